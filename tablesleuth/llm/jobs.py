"""Runnable jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesleuth.llm import bit_planes, decontamination, jaccard_join, language, licenses, line_dedup, mixing, quality, repeated_text, secrets, sharding, toxicity
from tablesleuth.llm.storage import stored

SHARDS = 8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _part(of: int) -> Column:
    """A document's part among ``of`` parts, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among eight equal shards, and its shard
    if there were nine. Texts without content count one byte."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(rows, "doc_id", [1.0] * SHARDS, ["size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, as large as the corpus, takes from every document."""
    rows = stored(_table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.mix_sources(rows).select("doc_id", "size", "source_size", "target", "taken", "position")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is made of ten-word windows of benchmark items, and of how many items."""
    found = decontamination.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.license_notices(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
                        F.array_min("starts").alias("first_word"), F.array_max("starts").alias("last_word"),
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_part(4) == 2, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_part(5) != 0).select("doc_id", "toxic")
    lexicon = toxicity.learn_toxicity(labels, docs)
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", F.coalesce(_part(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by known kind, a digest of these and all spans."""
    docs = _table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.learn_tagger(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != secrets.TAGGED)
    return found.select("doc_id", *[count(kind) for kind in secrets.KNOWN],
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by the similarity of their word shingles."""
    return jaccard_join.linked_groups(_table(spark, folder, "documents"))


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many lines it has and which of them nearly repeat a line kept elsewhere."""
    docs = _table(spark, folder, "documents")
    repeated = line_dedup.repeated_lines(docs).groupBy("doc_id").agg(
        F.sort_array(F.collect_list("line")).alias("repeated_lines"))
    ends = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.select("doc_id", F.coalesce(ends + 1, F.lit(0)).cast("long").alias("n_lines"))
    return lines.join(repeated, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("repeated_lines"), F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("repeated_lines", F.array().cast("array<int>")).alias("repeated_lines"))


def cut_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes repeat a passage that also starts earlier, and a digest of the rest."""
    found = repeated_text.remove_repeated_text(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector among forty, with how tight its cluster and all clusters are."""
    found, centroids = bit_planes.cluster_vectors(_table(spark, folder, "embeddings"))
    found = stored(found)
    per_cluster = {r["cluster"]: r["sum(distance)"] for r in found.groupBy("cluster").sum("distance").collect()}
    figures = spark.createDataFrame(
        [(k, per_cluster[k], sum(per_cluster.values()), ",".join(map(str, centroids[k]))) for k in sorted(per_cluster)],
        "cluster int, cluster_inertia long, inertia long, centroid string").withColumn("centroid_sha256", F.sha2("centroid", 256))
    return found.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
