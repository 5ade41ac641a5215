"""Relationship inference: aliases, naming facts, key containment and
foreign keys with confidence.

Value containment for *all* candidate column pairs is computed in one
shuffle, which gathers for each key text the set of columns that hold it.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..bundle import Bundle
from ..functions.names import entity_core, is_link_like, link_suffix, link_token, singular, table_aliases
from ..functions.text import key_text
from ..session import written
from .frames import col_of, union_all
from .keys import _link_like, key_text_long

MANY_TO_MANY_SCHEMA = ("table string, first_column string, first_parent string, second_column string, second_parent string, "
                       "pairs bigint, most_second bigint, most_first bigint, relation_type string, junction boolean")
REL_SCHEMA = ("child_table", "child_column", "parent_table", "parent_column")


def table_alias_frame(catalog: DataFrame) -> DataFrame:
    t = catalog.select("table").distinct()
    return t.select("table", F.explode(table_aliases(F.col("table"))).alias("alias")).distinct()


def name_tokens(catalog: DataFrame) -> DataFrame:
    t = F.lower(F.col("table"))
    low = F.lower(F.col("column"))
    return catalog.select(
        "table", "column",
        singular(t).alias("table_singular"),
        entity_core(t).alias("entity_core"),
        link_suffix(F.col("column")).alias("link_suffix"),
        link_token(F.col("column")).alias("link_token"),
        (low == F.concat(singular(entity_core(t)), F.lit("_id"))).alias("is_entity_id"),
    )


class KeyTexts:
    """Distinct key texts of link-like and key columns, built once per run."""

    def __init__(self, bundle: Bundle, pk_rows: list[tuple[str, str]]):
        self.bundle = bundle
        link_cols = [(t, c) for (t, _, c, _, _) in bundle.schema_rows() if _link_like(c)]
        cols = list(dict.fromkeys(link_cols + list(pk_rows)))
        self.link_cols = link_cols
        self.pk_cols = list(pk_rows)
        self.texts = key_text_long(bundle, cols).groupBy("table", "column", "key_text").agg(
            F.count(F.lit(1)).alias("rows"))


#: Columns whose presence one number holds, a bit for each.
COLUMNS_PER_NUMBER = 63


def fk_overlap(bundle: Bundle, keys: KeyTexts) -> DataFrame:
    """Containment of each link column's distinct key texts in every other
    table's key columns, for all pairs at once.

    Each text, as two hashes, meets itself once in a single shuffle, which gathers the set of columns that hold it.
    Only the number of texts for each such set is needed to compare all columns.
    """
    columns = list(dict.fromkeys(keys.link_cols + keys.pk_cols))
    parts = []
    for table in dict.fromkeys(t for t, _ in columns):
        types = {f.name: f.dataType for f in bundle[table].schema.fields}
        parts.append(bundle[table].select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("place"), key_text(col_of(c), types[c]).alias("text"))
            for i, (t, c) in enumerate(columns) if t == table]))))
    shared: dict[tuple[int, int], int] = {}
    if parts:
        numbers = range(0, len(columns), COLUMNS_PER_NUMBER)
        bit = lambda start: F.when(F.col("place").between(start, start + COLUMNS_PER_NUMBER - 1),
                                   F.expr(f"shiftleft(1L, place - {start})")).otherwise(F.lit(0).cast("long"))
        sets = [f"set{start}" for start in numbers]
        texts = union_all(parts).where("text is not null").groupBy(*[F.xxhash64(F.lit(salt), "text") for salt in (0, 1)]) \
            .agg(*[F.bit_or(bit(start)).alias(name) for start, name in zip(numbers, sets)])
        held = F.array_compact(F.array(*[
            F.when(F.getbit(sets[i // COLUMNS_PER_NUMBER], F.lit(i % COLUMNS_PER_NUMBER)) == 1, F.lit(i)) for i in range(len(columns))]))
        pairs = texts.groupBy(*sets).agg(F.count(F.lit(1)).alias("n")).select(held.alias("held"), "n") \
            .select(F.explode("held").alias("one"), "held", "n").select("one", F.explode("held").alias("other"), "n")
        shared = {(r["one"], r["other"]): r["n"] for r in pairs.groupBy("one", "other").agg(F.sum("n").alias("n")).collect()}
    place = {column: i for i, column in enumerate(columns)}
    rows = []
    for child in keys.link_cols:
        distinct = shared.get((place[child], place[child]), 0)
        for parent in keys.pk_cols:
            if distinct and child[0] != parent[0]:
                matched = shared.get((place[child], place[parent]), 0)
                rows.append((*child, *parent, distinct, shared.get((place[parent], place[parent]), 0), matched, matched / distinct))
    return bundle.spark.createDataFrame(
        rows, ", ".join(f"{c} string" for c in REL_SCHEMA) + ", child_distinct bigint, parent_distinct bigint, matched bigint, overlap double")


def sampled_overlap(bundle: Bundle, keys: list[tuple[str, str]], target: int = 15000, error: float = 0.01) -> DataFrame:
    """Containment of link columns in the columns ``keys``, estimated from a sample of key texts.

    A text is in the sample of its column when its hash is below a limit, whichever row or table it stands in. The limit
    follows from an estimate of the distinct texts, so tasks drop the others before any shuffle, and columns with at most
    ``target`` texts keep all. The samples, about ``target`` hashes for each link column, go to every task that reads keys.
    """
    hashed = lambda columns: key_text_long(bundle, columns).select("table", "column", F.xxhash64("key_text").alias("h"))
    links = [(t, c) for t, _, c, _, _ in bundle.schema_rows() if _link_like(c)]
    texts = hashed(links)
    sizes = texts.groupBy("table", "column").agg(F.approx_count_distinct("h", error).alias("n"))
    # columns of up to target texts are estimated at most some standard errors above that
    share = F.when(F.col("n") <= target * (1 + 5 * error), 1.0).otherwise(target / F.col("n"))
    kept = (texts.join(F.broadcast(sizes.select("table", "column", share.alias("share"))), ["table", "column"])
            .where(F.pmod("h", F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("table", "column", "h").distinct())
    kept = written(kept.select(F.col("table").alias("child_table"), F.col("column").alias("child_column"), "h"))
    sampled = kept.groupBy("child_table", "child_column").agg(F.count(F.lit(1)).alias("sampled_child"))
    found = (hashed(keys).select(F.col("table").alias("parent_table"), F.col("column").alias("parent_column"), "h")
             .join(F.broadcast(kept), "h").where("child_table != parent_table").distinct()
             .groupBy(*REL_SCHEMA).agg(F.count(F.lit(1)).alias("found")))
    parents = bundle.spark.createDataFrame(keys, "parent_table string, parent_column string")
    pairs = sampled.join(F.broadcast(parents), F.col("child_table") != F.col("parent_table"))
    return pairs.join(found, list(REL_SCHEMA), "left").select(
        *REL_SCHEMA, "sampled_child", (F.coalesce("found", F.lit(0)) / F.col("sampled_child")).alias("overlap_estimate"))


def fk_candidates(catalog: DataFrame, pk: DataFrame, stats: DataFrame, overlap: DataFrame) -> DataFrame:
    """Scored (child column, parent key) candidates before picking the best parent."""
    toks = name_tokens(catalog)
    aliases = table_alias_frame(catalog)
    pk_counts = pk.groupBy("table").agg(F.count(F.lit(1)).alias("pk_n"))
    lone = pk.join(pk_counts, "table").where(F.col("pk_n") == 1).select("table", "column", F.lit(True).alias("lone"))
    child_with_texts = overlap.select("child_table", "child_column").distinct()
    child = (
        toks.where(is_link_like(F.col("column")) & ~F.col("is_entity_id"))
        .join(lone, ["table", "column"], "left").where(F.col("lone").isNull())
        .select(F.col("table").alias("child_table"), F.col("column").alias("child_column"), F.col("link_token").alias("token"))
        .join(child_with_texts, ["child_table", "child_column"], "left_semi")
    )
    # Parent key columns whose non-null values are distinct.
    uniq = stats.where(F.col("distinct_values") == F.col("non_null")).select("table", "column")
    parents = pk.join(uniq, ["table", "column"], "left_semi").select(
        F.col("table").alias("parent_table"), F.col("column").alias("parent_column"))
    ali = aliases.select(F.col("table").alias("parent_table"), "alias")
    by_alias = child.join(F.broadcast(ali), (F.col("alias") == F.col("token")) | (F.col("alias") == singular(F.col("token")))) \
        .select("child_table", "child_column", "token", "parent_table")
    by_name = child.join(F.broadcast(parents), F.lower(F.col("parent_column")) == F.lower(F.col("child_column"))) \
        .select("child_table", "child_column", "token", "parent_table")
    cand_tables = by_alias.unionByName(by_name).distinct().where(F.col("child_table") != F.col("parent_table"))
    cand = cand_tables.join(parents, "parent_table")
    match = ali.select("parent_table", F.col("alias").alias("m_alias"))
    cand = cand.join(match, (cand["parent_table"] == match["parent_table"]) & (F.col("m_alias") == F.col("token")), "left") \
        .drop(match["parent_table"]).withColumn("table_match", F.col("m_alias").isNotNull()).drop("m_alias").distinct()
    core = F.lower(F.col("parent_table"))
    same = F.lower(F.col("parent_column")) == F.lower(F.col("child_column"))
    tm = F.col("table_match")
    name = F.greatest(
        F.when(tm, 0.2).otherwise(0.0),
        F.when(same & tm, 0.95).when(same, 0.65).otherwise(0.0),
        F.when((F.lower(F.col("parent_column")) == "id") & tm, 0.8).otherwise(0.0),
        F.when(singular(entity_core(core)) == singular(F.col("token")), 0.98).otherwise(0.0),
    )
    min_overlap = F.when(same & tm, 0.08).otherwise(0.25)
    scored = cand.withColumn("name_score", name).withColumn("min_overlap", min_overlap) \
        .join(overlap.select(*REL_SCHEMA, "overlap"), list(REL_SCHEMA))
    return scored.where((F.col("name_score") >= 0.75) & (F.col("overlap") >= F.col("min_overlap"))) \
        .withColumn("base_score", 0.7 * F.col("name_score") + 0.3 * F.col("overlap"))


def semantic_adjustment(cands: DataFrame, roles: DataFrame, entities: DataFrame) -> DataFrame:
    r = roles.select("table", "column", "role")
    e = entities.select("table", "entity")
    j = (
        cands.join(F.broadcast(r.toDF("child_table", "child_column", "child_role")), ["child_table", "child_column"], "left")
        .join(F.broadcast(r.toDF("parent_table", "parent_column", "parent_role")), ["parent_table", "parent_column"], "left")
        .join(F.broadcast(e.toDF("child_table", "child_entity")), "child_table", "left")
        .join(F.broadcast(e.toDF("parent_table", "parent_entity")), "parent_table", "left")
    )
    keyish = ("business_key", "foreign_key")
    adj = (
        F.when(F.col("child_role").isin(*keyish) & F.col("parent_role").isin(*keyish), 0.08).otherwise(0.0)
        + F.when(F.col("child_entity") == F.col("parent_entity"), 0.06).otherwise(0.0)
        - F.when((F.col("child_role") == "measure") | (F.col("parent_role") == "measure"), 0.12).otherwise(0.0)
        - F.when((F.col("child_role") == "event_time") | (F.col("parent_role") == "event_time"), 0.05).otherwise(0.0)
    )
    return j.withColumn("adjustment", F.least(F.lit(0.2), F.greatest(F.lit(-0.2), adj)))


def best_parent(cands: DataFrame, with_adjustment: bool) -> DataFrame:
    score = F.col("base_score") + (F.col("adjustment") if with_adjustment else F.lit(0.0))
    c = cands.withColumn("score", score).where(F.col("score") > 0)
    w = Window.partitionBy("child_table", "child_column").orderBy(F.desc("score"), "parent_table", "parent_column")
    best = c.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    cols = [*REL_SCHEMA, F.lit("many-to-one").alias("relation_type"),
            F.round(F.least(F.lit(1.0), F.col("score")), 3).alias("confidence")]
    if with_adjustment:
        cols.append(F.round("adjustment", 3).alias("semantic_adjustment"))
    return best.select(*cols)


def fk_uplift(baseline: DataFrame, semantic: DataFrame) -> DataFrame:
    b = baseline.select(*REL_SCHEMA, F.col("confidence").alias("before_confidence"))
    s = semantic.select(*REL_SCHEMA, F.col("confidence").alias("after_confidence"), "semantic_adjustment")
    totals = baseline.agg(F.count(F.lit(1)).alias("baseline_count"),
                          F.round(F.coalesce(F.avg("confidence"), F.lit(0.0)), 4).alias("baseline_avg")) \
        .crossJoin(semantic.agg(F.count(F.lit(1)).alias("semantic_count"),
                                F.round(F.coalesce(F.avg("confidence"), F.lit(0.0)), 4).alias("semantic_avg"))) \
        .withColumn("delta_avg", F.round(F.col("semantic_avg") - F.col("baseline_avg"), 4))
    changed = b.join(s, list(REL_SCHEMA)).where(F.abs(F.col("after_confidence") - F.col("before_confidence")) > 1e-9) \
        .withColumn("delta", F.round(F.col("after_confidence") - F.col("before_confidence"), 3))
    placeholder = totals.select(*[F.lit(None).cast("string").alias(c) for c in REL_SCHEMA],
                                *[F.lit(None).cast("double").alias(c) for c in
                                  ("before_confidence", "after_confidence", "delta", "semantic_adjustment")],
                                F.lit(1).alias("__ph"))
    edges = changed.select(*REL_SCHEMA, "before_confidence", "after_confidence", "delta", "semantic_adjustment",
                           F.lit(0).alias("__ph"))
    both = edges.unionByName(placeholder)
    w = Window.partitionBy()
    both = both.withColumn("__n", F.count_if(F.col("__ph") == 0).over(w)).where((F.col("__ph") == 0) | (F.col("__n") == 0))
    return both.crossJoin(totals).select(
        *REL_SCHEMA, "before_confidence", "after_confidence", "delta", "semantic_adjustment",
        "baseline_count", "semantic_count", "baseline_avg", "semantic_avg", "delta_avg")


def merged_relationships(declared: DataFrame, inferred: DataFrame) -> DataFrame:
    """Declared edges first, then inferred ones; self links and repeats dropped."""
    d = declared.select(*REL_SCHEMA, F.lit("many-to-one").alias("relation_type"), F.lit(1.0).alias("confidence"),
                        F.lit("declared").alias("source"), F.lit(0).alias("__o"))
    i = inferred.select(*REL_SCHEMA, "relation_type", "confidence", F.lit("inferred").alias("source"), F.lit(1).alias("__o"))
    u = d.unionByName(i).where(F.col("child_table") != F.col("parent_table"))
    w = Window.partitionBy(*REL_SCHEMA).orderBy("__o")
    return u.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn", "__o")


def many_to_many_links(bundle: Bundle, edges: DataFrame) -> DataFrame:
    """How the parents of each table's link columns are related through it, for every two of these columns.

    A table is a junction of two parents when no pair of their keys stands in rows that differ; rows are
    compared by two 64-bit hashes. Rows without a key in either column are left out.
    """
    links = {(e["child_table"], e["child_column"]): e["parent_table"] for e in edges.collect()}
    parts = []
    for table, df in bundle.tables.items():
        nulls = F.array(*[col_of(c).isNull() for c in df.columns])
        hashes = [F.xxhash64(F.lit(salt), nulls, *map(col_of, df.columns)) for salt in (1, 2)]
        for one, two in combinations([f for f in df.schema.fields if (table, f.name) in links], 2):
            parents = links[table, one.name], links[table, two.name]
            if parents[0] == parents[1]:
                continue
            first, second = (key_text(col_of(f.name), f.dataType) for f in (one, two))
            rows = df.select(first.alias("first"), second.alias("second"), hashes[0].alias("h1"), hashes[1].alias("h2"))
            pairs = rows.dropna(subset=["first", "second"]).groupBy("first", "second").agg(
                ((F.min("h1") != F.max("h1")) | (F.min("h2") != F.max("h2"))).alias("differ"))
            keys = pairs.select("differ", F.inline(F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("key"))
                                                             for side in ("first", "second")])))
            partners = keys.groupBy("side", "key").agg(F.count(F.lit(1)).alias("n"), F.bool_or("differ").alias("differ"))
            is_first = F.col("side") == "first"
            parts.append(partners.agg(
                F.sum(F.when(is_first, F.col("n"))).alias("pairs"), F.max(F.when(is_first, F.col("n"))).alias("most_second"),
                F.max(F.when(~is_first, F.col("n"))).alias("most_first"), F.bool_or("differ").alias("differ"),
            ).select(*[F.lit(v).alias(k) for k, v in (("table", table), ("first_column", one.name), ("first_parent", parents[0]),
                                                      ("second_column", two.name), ("second_parent", parents[1]))],
                     *[F.coalesce(c, F.lit(0)).alias(c) for c in ("pairs", "most_second", "most_first")],
                     (~F.coalesce("differ", F.lit(False))).alias("junction")))
    if not parts:
        return bundle.spark.createDataFrame([], MANY_TO_MANY_SCHEMA)
    side = lambda c: F.when(F.col(c) > 1, "many").otherwise("one")
    return union_all(parts).withColumn("relation_type", F.concat(side("most_first"), F.lit("-to-"), side("most_second"))) \
        .select(*[c.split()[0] for c in MANY_TO_MANY_SCHEMA.split(", ")])


def edge_layers(tables: list[str], edges: list[tuple[str, str]]) -> list[tuple[str, int, bool]]:
    """Layer of each table in the parent -> child graph.

    The graph has at most one edge per column, so it is catalog metadata; a
    settled table (no incoming edge, or all parents settled) gets the longest
    path from a root, others the largest settled-parent layer + 1, else 0.
    """
    parents: dict[str, set[str]] = {t: set() for t in tables}
    for p, c in edges:
        if p != c and c in parents and p in parents:
            parents[c].add(p)
    layer: dict[str, int] = {}
    settled: set[str] = set()
    changed = True
    while changed:
        changed = False
        for t in tables:
            if t in settled:
                continue
            if all(p in settled for p in parents[t]):
                layer[t] = max([layer[p] + 1 for p in parents[t]], default=0)
                settled.add(t)
                changed = True
    out = []
    for t in tables:
        if t in settled:
            out.append((t, layer[t], True))
        else:
            sp = [layer[p] + 1 for p in parents[t] if p in settled]
            out.append((t, max(sp, default=0), False))
    return out


def orphan_references(bundle: Bundle, edges: DataFrame, keys: KeyTexts) -> DataFrame:
    """Child rows and distinct key texts of each edge that find no parent row."""
    texts = keys.texts
    e = edges.select(*REL_SCHEMA)
    child = texts.select(F.col("table").alias("child_table"), F.col("column").alias("child_column"), "key_text", "rows")
    parent = texts.select(F.col("table").alias("parent_table"), F.col("column").alias("parent_column"),
                          "key_text", F.lit(True).alias("found"))
    j = child.join(F.broadcast(e), ["child_table", "child_column"]).join(
        parent, ["parent_table", "parent_column", "key_text"], "left")
    agg = j.groupBy(*REL_SCHEMA).agg(
        F.sum("rows").alias("child_rows"),
        F.sum(F.when(F.col("found").isNull(), F.col("rows")).otherwise(0)).alias("orphan_rows"),
        F.count_if(F.col("found").isNull()).alias("orphan_values"),
    )
    # Rows with no key text: column non-null count minus rows carrying a text.
    nulls = []
    for r in edges.select("child_table", "child_column").distinct().collect():
        df = bundle[r["child_table"]]
        nulls.append((r["child_table"], r["child_column"], df))
    parts = []
    for t, c, df in nulls:
        dt = df.schema[c].dataType
        parts.append(df.agg(F.count_if(key_text(col_of(c), dt).isNull()).alias("null_rows"))
                     .select(F.lit(t).alias("child_table"), F.lit(c).alias("child_column"), "null_rows"))
    null_df = union_all(parts) if parts else bundle.spark.createDataFrame([], "child_table string, child_column string, null_rows bigint")
    out = e.join(agg, list(REL_SCHEMA), "left").join(null_df, ["child_table", "child_column"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *REL_SCHEMA,
        F.coalesce("child_rows", zero).cast("bigint").alias("child_rows"),
        F.coalesce("orphan_rows", zero).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_values", zero).cast("bigint").alias("orphan_values"),
        F.coalesce("null_rows", zero).cast("bigint").alias("null_rows"),
        F.when(F.coalesce("child_rows", zero) == 0, F.lit(0.0))
        .otherwise(F.col("orphan_rows") / F.col("child_rows")).alias("orphan_share"),
    )
