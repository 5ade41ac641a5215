"""Quality rules whose cutoffs follow each language and source.

Everything here is DataFrame operations. Every document gets a few measures;
one mergeable quantile sketch per measure, language and source then says what is
usual there, and documents far outside of it are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesleuth.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Measures under adaptive cutoffs, with the least spread that counts as usual.
SPREAD = {"symbol_share": 0.01, "repeat_share": 0.1, "dup_line_share": 0.15, "mark_share": 0.03,
          "mean_word": 1.0, "sameness": 0.1}


def _words_in_repeats(hashes: Column) -> Column:
    """Words in windows whose hash occurs at least twice in ``hashes`` (one per window, in text order)."""
    tagged = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = lambda xs: F.filter(xs, lambda x, i: ((i > 0) & (F.get(xs, i - 1)["h"] == x["h"]))
                                | F.coalesce(F.get(xs, i + 1)["h"] == x["h"], F.lit(False)))
    # let: binds an array once, so that the lambdas above look it up instead of building it again
    let = lambda value, body: F.element_at(F.transform(F.array(value), body), 1)
    starts = let(tagged, lambda xs: F.sort_array(F.transform(again(xs), lambda x: x["i"])))
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(starts, zero, lambda s, i: F.struct(
        (s["words"] + i + WINDOW - F.greatest(i, s["end"])).alias("words"), (i + WINDOW).alias("end")),
        lambda s: s["words"])


def measures(docs: DataFrame) -> DataFrame:
    """Counts over each whole text: one row per row of ``docs``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line)
    and ``n_repeat_words`` (words in eight-word windows that occur more than
    once), besides shares derived from them. Null and blank texts count zero.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    hashed = (docs.select("doc_id", "lang", "source",
                          F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
                          F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                          F.regexp_count(text, F.lit("[!?*_=~]")).cast("long").alias("__marks"),
                          lines.alias("__lines"),
                          F.transform(words, lambda w: F.xxhash64(w)).alias("__words")))
    word = F.col("__words")
    windows = F.when(F.size(word) < WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice(word, F.lit(1), F.size(word) - (WINDOW - 1)),
                    lambda _, i: F.xxhash64(*[F.get(word, i + k) for k in range(WINDOW)])))
    counted = hashed.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols", "__marks", windows.alias("__windows"),
        F.size(word).cast("long").alias("n_words"), F.size(F.array_distinct(word)).alias("__distinct"),
        F.size("__lines").cast("long").alias("__n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"))
    window = F.col("__windows")
    repeats = F.when(F.size(F.array_distinct(window)) < F.size(window), _words_in_repeats(window)).otherwise(0)
    n = F.greatest(F.col("n_words"), F.lit(1))
    return (counted.withColumn("n_repeat_words", repeats.cast("long"))
            .withColumn("symbol_share", F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)))
            .withColumn("mark_share", F.col("__marks") / F.greatest(F.col("word_chars"), F.lit(1)))
            .withColumn("repeat_share", F.col("n_repeat_words") / n)
            .withColumn("dup_line_share", F.col("n_dup_lines") / F.greatest(F.col("__n_lines"), F.lit(1)))
            .withColumn("mean_word", F.col("word_chars") / n)
            .withColumn("sameness", F.when(F.col("n_words") < 50, 0.0).otherwise(
                1 - F.col("__distinct") / F.pow(n.cast("double"), F.lit(0.9))))
            .drop("__marks", "__windows", "__distinct", "__n_lines"))


def cutoffs(measured: DataFrame, reach: float = 6.0, least_docs: int = 200) -> DataFrame:
    """The highest usual value of every measure, per ``lang`` and ``source``.

    It lies ``reach`` times the distance from the lower quartile to the median
    above the median, so that junk, which lies high, does not widen it. A source
    that is mostly junk is held to the cutoff of its language, whose sketch is the
    merger of its sources' sketches: the lower of both counts. Groups under
    ``least_docs`` documents take that of their language.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.col(m).cast("double"), 2000).alias(m) for m in SPREAD])
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in SPREAD])
    both = sketches.join(merged.withColumnRenamed("lang", "__lang"), F.col("lang").eqNullSafe(F.col("__lang")))

    def highest(measure: str) -> Column:
        def limit(sketch: str) -> Column:
            lower, mid = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5))
            return mid + reach * F.greatest(mid - lower, F.lit(SPREAD[measure] / 2))

        # least() passes over null
        return F.least(F.when(F.col("n") >= least_docs, limit(measure)), limit(f"all_{measure}"))

    return both.select("lang", "source", *[highest(m).alias(f"max_{m}") for m in SPREAD])


def judge(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows. ``kept`` is false for
    those and for documents above a cutoff of their language and source.
    """
    measured = stored(measures(docs))
    limits = cutoffs(measured).withColumnsRenamed({"lang": "__lang", "source": "__source"})
    usual = F.lit(True)
    for m in SPREAD:
        usual = usual & (F.col(m) <= F.col(f"max_{m}"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("__lang"))
                          & F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & usual).drop("__lang", "__source"))
