"""One analysis run over a bundle: shared intermediate results built once.

Two kinds of intermediates:

* data-sized ones (the key texts) stay distributed; they are persisted only when a run performs several actions
  on them (``persist_large``);
* catalog-sized ones (one row per column, key, edge or table: profiles,
  keys, roles, edges, scores) are materialized once as small local
  relations. Their size is bounded by the number of columns, never by the
  number of rows, and materializing them keeps later plans short and lets
  driver-side decisions (which columns are keys or time columns) read them
  without rescanning data.
"""

from __future__ import annotations

from functools import cached_property
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..bundle import Bundle
from ..config import default_config
from ..operators import checks as C
from ..operators import keys as K
from ..operators import profile as P
from ..operators import quality as Q
from ..operators import relations as R
from ..operators import semantic as S
from ..operators import temporal as TM


class BundleAnalysis:
    def __init__(self, bundle: Bundle, config: dict[str, Any] | None = None, expected_gap_days: float | None = None,
                 persist_large: bool = False, full_profile: bool = False):
        self.bundle = bundle
        self.persist_large = persist_large
        self.full_profile = full_profile
        self.spark = bundle.spark
        self.config = config or default_config()
        self.expected_gap_days = expected_gap_days
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK, large: bool = False) -> DataFrame:
        """Persist a result for the run. Catalog-sized results are always kept;
        data-sized ones only when the run asked for it (several actions)."""
        if large and not self.persist_large:
            return df
        df = df.persist(level)
        self._persisted.append(df)
        return df

    def _small(self, df: DataFrame) -> DataFrame:
        """Materialize a catalog-sized result as a local relation."""
        return self.spark.createDataFrame(df.collect(), df.schema)

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    def under(self, config: dict[str, Any]) -> "BundleAnalysis":
        """This analysis under another configuration. What the tables alone decide (profiles and keys) is kept,
        and the cadence of all time columns of both is measured once."""
        other = BundleAnalysis(self.bundle, config, self.expected_gap_days, self.persist_large, self.full_profile)
        for name in ("stats", "composite", "pk"):
            other.__dict__[name] = getattr(self, name)
        columns = list(dict.fromkeys(self.time_columns + other.time_columns))
        measured = self._small(TM.temporal_adjustment(self.bundle, columns, self.expected_gap_days))
        for one in (self, other):
            own = self.spark.createDataFrame(one.time_columns, "table string, column string")
            one.__dict__["temporal"] = measured.join(own, ["table", "column"], "left_semi")
        return other

    # -- catalog-level -------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return self.bundle.catalog()

    @cached_property
    def tables(self) -> DataFrame:
        return self.bundle.table_catalog()

    @cached_property
    def roles_full(self) -> DataFrame:
        return self._small(S.column_roles(self.catalog, self.config, with_candidates=True))

    @cached_property
    def roles(self) -> DataFrame:
        return self.roles_full.select("table", "column", "role", "confidence", "source", "canonical_name",
                                      "business_term", "entity")

    @cached_property
    def entities(self) -> DataFrame:
        return self._small(S.table_entities(self.catalog, self.config))

    @cached_property
    def labels(self) -> DataFrame:
        return S.column_labels(self.catalog)

    @cached_property
    def suggestions(self) -> DataFrame:
        return self._small(S.role_suggestions(self.catalog, self.config))

    @cached_property
    def ambiguities(self) -> DataFrame:
        return S.role_ambiguities(self.suggestions)

    # -- data profile --------------------------------------------------
    @cached_property
    def stats(self) -> DataFrame:
        return self._small(P.column_stats(self.bundle))

    @cached_property
    def counts(self) -> DataFrame:
        """Row, null and distinct counts per column; read off the full profile when this
        run already built it, else exact only for columns that may be keys."""
        if self.full_profile or "stats" in self.__dict__:
            return self.stats.select("table", "table_order", "column", "position", "dtype", "rows", "non_null",
                                     "nulls", "distinct_values")
        return self._small(P.column_counts(self.bundle))

    @cached_property
    def row_counts(self) -> DataFrame:
        """Rows and columns per table, read off the column profile."""
        return self.counts.groupBy("table").agg(F.max("rows").alias("rows"), F.count(F.lit(1)).cast("int").alias("columns"))

    @cached_property
    def types(self) -> DataFrame:
        """Value classes per column; read off the full profile when this run builds it."""
        if self.full_profile or "stats" in self.__dict__:
            return self.stats
        return self._small(P.type_counts(self.bundle))

    @cached_property
    def consistency(self) -> DataFrame:
        return P.type_consistency(self.types)

    @cached_property
    def samples(self) -> DataFrame:
        return P.sample_values(self.bundle)

    # -- keys and relationships ------------------------------------------
    @cached_property
    def composite(self) -> DataFrame:
        return self._small(K.composite_keys(self.bundle, self.counts))

    @cached_property
    def pk(self) -> DataFrame:
        return self._small(K.primary_keys(self.counts, self.composite))

    @cached_property
    def pk_rows(self) -> list[tuple[str, str]]:
        return [(r["table"], r["column"]) for r in self.pk.select("table", "column").collect()]

    @cached_property
    def key_texts(self) -> R.KeyTexts:
        kt = R.KeyTexts(self.bundle, self.pk_rows)
        kt.texts = self._keep(kt.texts, large=True)
        return kt

    @cached_property
    def overlap(self) -> DataFrame:
        return self._small(R.fk_overlap(self.bundle, self.key_texts))

    @cached_property
    def fk_candidates(self) -> DataFrame:
        c = R.fk_candidates(self.catalog, self.pk, self.counts, self.overlap)
        return self._small(R.semantic_adjustment(c, self.roles, self.entities))

    @cached_property
    def foreign_keys(self) -> DataFrame:
        return self._small(R.best_parent(self.fk_candidates, with_adjustment=False))

    @cached_property
    def semantic_foreign_keys(self) -> DataFrame:
        return self._small(R.best_parent(self.fk_candidates, with_adjustment=True))

    # -- time ------------------------------------------------------------
    @cached_property
    def time_columns(self) -> list[tuple[str, str]]:
        r = self.roles.where(F.col("role") == "event_time").select("table", "column")
        lab = self.labels.where(F.col("label") == "time dimension").select("table", "column")
        rows = r.unionByName(lab).distinct().join(self.catalog, ["table", "column"]) \
            .orderBy("table_order", "position").select("table", "column").collect()
        return [(x["table"], x["column"]) for x in rows]

    @cached_property
    def temporal(self) -> DataFrame:
        return self._small(TM.temporal_adjustment(self.bundle, self.time_columns, self.expected_gap_days))

    # -- quality -----------------------------------------------------------
    @cached_property
    def quality(self) -> DataFrame:
        return self._small(Q.table_quality(self.types, self.consistency, self.temporal, self.tables))

    @cached_property
    def violations(self) -> DataFrame:
        return self._small(C.constraint_violations(self.bundle, self.roles, self.config))

    @cached_property
    def issues(self) -> DataFrame:
        stats = self.stats
        return self._small(Q.quality_issues(stats, self.roles, self.temporal, self.pk))

    @cached_property
    def dictionary(self) -> DataFrame:
        stats = self.stats
        d = Q.data_dictionary(stats, self.roles, self.pk, self.consistency, self.samples)
        return self._small(d)

    @cached_property
    def dictionary_columns(self) -> DataFrame:
        return self.dictionary.drop("table_order", "position")
