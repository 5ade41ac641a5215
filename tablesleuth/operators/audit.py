"""Audit fingerprints and the append-only audit ledger.

A table fingerprint is order independent: every row is hashed with two
independently salted 64-bit hashes (with a null mask so NULL positions are
distinguishable), and the hashes are *summed* as exact decimals. Sums, unlike
XOR, change when a row is repeated. The per-table partial sums are plain
aggregates, so fingerprinting a table costs one scan and no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..bundle import Bundle
from ..functions.text import string_form
from .frames import col_of, union_all

TWO_64 = 18446744073709551616


def _row_hash(df: DataFrame, salt: str) -> F.Column:
    fields = df.schema.fields
    mask = F.array(*[col_of(f.name).isNull() for f in fields])
    values = [string_form(col_of(f.name), f.dataType) for f in fields]
    return F.xxhash64(F.lit(salt), mask, *values).cast("decimal(20,0)")


def audit_fingerprint(bundle: Bundle) -> DataFrame:
    parts = []
    for name, df in bundle.tables.items():
        schema_text = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
        agg = df.agg(F.count(F.lit(1)).alias("rows"),
                     F.coalesce(F.sum(_row_hash(df, "a")), F.lit(0)).cast("decimal(38,0)").alias("h1"),
                     F.coalesce(F.sum(_row_hash(df, "b")), F.lit(0)).cast("decimal(38,0)").alias("h2"))
        text = F.concat_ws("|", F.lit(schema_text), F.col("rows").cast("string"),
                           F.pmod(F.col("h1"), F.lit(str(TWO_64)).cast("decimal(38,0)")).cast("string"),
                           F.pmod(F.col("h2"), F.lit(str(TWO_64)).cast("decimal(38,0)")).cast("string"))
        parts.append(agg.select(F.lit(name).alias("table"), "rows", F.sha2(text, 256).alias("fingerprint")))
    return union_all(parts)


def bundle_hash(fingerprints: DataFrame) -> DataFrame:
    """SHA-256 over the sorted (table, rows, fingerprint) entries."""
    entries = fingerprints.select(F.concat_ws(":", "table", F.col("rows").cast("string"), "fingerprint").alias("e"))
    return entries.agg(F.sha2(F.array_join(F.array_sort(F.collect_list("e")), "\n"), 256).alias("hash"),
                       F.count(F.lit(1)).cast("int").alias("tables"))


def audit_entry(fingerprints: DataFrame, relationships: DataFrame, actor: str = "Team",
                artifact: str = "analysis_snapshot", now: dt.datetime | None = None) -> DataFrame:
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    h = bundle_hash(fingerprints)
    r = relationships.agg(F.count(F.lit(1)).alias("relationships"))
    return h.crossJoin(r).select(
        F.lit(now).cast("timestamp_ntz").alias("committed_at"), F.lit(actor).alias("actor"), F.lit(artifact).alias("artifact"),
        "tables", "relationships", "hash", F.lit("locked").alias("status"))


def append_ledger(entry: DataFrame, folder: str) -> None:
    """Append the entry as a new JSON file; earlier ledger files are never touched."""
    entry.coalesce(1).write.mode("append").json(folder)
