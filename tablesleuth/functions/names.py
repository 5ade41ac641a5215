"""Naming rules as Column expressions over a catalog of table and column names.

Relationship inference and the semantic layer reason about names only, so
they run over the catalog DataFrame ``(table, column, ...)`` rather than
over data; the same expressions work for a catalog of any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes that make a column look like a reference to another table.
LINK_SUFFIXES = ("_id", "_code", "_key", "_prefix")
# Tokens ignored when deriving a table's entity core.
CORE_NOISE = ("dataset", "table", "data")
# Tokens ignored when listing per-token table aliases.
ALIAS_NOISE = ("dataset", "table", "data", "dim", "fact")
# Leading tokens that mark a prefixed warehouse table name.
CORE_PREFIXES = ("olist", "dim", "fact", "stg")


def norm(c: Column) -> Column:
    """Lower case, runs of characters outside a-z0-9 as '_', outer '_' removed."""
    s = F.regexp_replace(F.lower(F.trim(c)), r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def singular(c: Column) -> Column:
    """``ies`` -> ``y`` (longer than 3), else drop a final ``s`` unless ``ss``."""
    drop_s = F.substring(c, F.lit(1), F.length(c) - 1)
    return (
        F.when(c.endswith("ies") & (F.length(c) > 3), F.regexp_replace(c, r"ies$", "y"))
        .when(c.endswith("s") & ~c.endswith("ss") & (F.length(c) > 1), drop_s)
        .otherwise(c)
    )


def tokens(c: Column) -> Column:
    """Non-empty '_'-separated tokens of the lower-cased name."""
    return F.filter(F.split(F.lower(c), "_"), lambda t: t != "")


def entity_core(table: Column) -> Column:
    """Entity core of a table name: noise tokens dropped; a known prefix removed
    when at least two tokens remain, else the last token."""
    toks = tokens(table)
    kept = F.filter(toks, lambda t: ~t.isin(*CORE_NOISE))
    base = F.when(F.size(kept) == 0, toks).otherwise(kept)
    prefixed = (F.size(base) >= 2) & F.element_at(base, 1).isin(*CORE_PREFIXES)
    rest = F.slice(base, 2, F.size(base))
    return F.when(prefixed, F.array_join(F.filter(rest, lambda t: ~t.isin(*CORE_NOISE)), "_")).otherwise(
        F.element_at(base, -1)
    )


def link_suffix(column: Column) -> Column:
    """First link suffix the lower-cased column name ends with, else NULL."""
    low = F.lower(column)
    expr = F.lit(None).cast("string")
    for suffix in reversed(LINK_SUFFIXES):
        expr = F.when(low.endswith(suffix), F.lit(suffix)).otherwise(expr)
    return expr


def link_token(column: Column) -> Column:
    """Lower-cased column name without its link suffix."""
    low = F.lower(column)
    suf = link_suffix(column)
    return F.when(suf.isNull(), low).otherwise(F.substring(low, F.lit(1), F.length(low) - F.length(suf)))


def is_id_like(column: Column) -> Column:
    low = F.lower(column)
    return (low == "id") | low.endswith("_id")


def is_link_like(column: Column) -> Column:
    low = F.lower(column)
    out = F.lit(False)
    for suffix in LINK_SUFFIXES:
        out = out | low.endswith(suffix)
    return out


def table_aliases(table: Column) -> Column:
    """Array of distinct non-empty name variants of a table."""
    t = F.lower(table)
    nounder = F.regexp_replace(t, "_", "")
    base = F.array(t, singular(t), nounder, singular(nounder))
    toks = tokens(t)
    all_but_last = F.array_join(F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))), "_")
    parts = F.concat(
        F.array(F.element_at(toks, 1), F.element_at(toks, -1), all_but_last),
        F.filter(toks, lambda x: ~x.isin(*ALIAS_NOISE)),
    )
    parts = F.concat(parts, F.transform(parts, singular))
    extra = F.when(t.contains("_"), parts).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.filter(F.concat(base, extra), lambda x: x.isNotNull() & (x != "")))
