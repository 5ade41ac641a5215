"""Answers to a whole mailbox of questions at once.

Most questions share their answer with many others: all that ask for the top five
products, say. So every message gets the key of its answer, each answer
is worked out once for all its keys, and a join brings both together. No query runs per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..bundle import Bundle
from ..operators import business as B
from ..operators.frames import union_all
from .questions import comparison_expr, entity_table, intent_expr, question_parameters_expr, record_lookups

ITEM = "struct<label:string,number:double,text:string>"
MOST_PRODUCTS, MOST_CUSTOMERS = 25, 50
MEASURES = ("total", "count", "average")


def _item(label: Column, number: Column | None = None, text: Column | None = None) -> Column:
    return F.struct(*[(F.lit(None) if x is None else x).cast(kind).alias(name) for x, name, kind in
                      ((label, "label", "string"), (number, "number", "double"), (text, "text", "string"))])


def _in_order(order: str, item: Column) -> Column:
    """Aggregate: the items in ascending ``order``."""
    return F.transform(F.sort_array(F.collect_list(F.struct(order, item.alias("item")))), lambda x: x["item"]).alias("answer")


def _key(*parts: str | Column) -> Column:
    return F.concat_ws(":", *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])


def _asked(questions: DataFrame, names: list[str]) -> DataFrame:
    """``message_id``, ``question``, ``intent`` and the ``key`` of the answer."""
    q = F.lower("question")
    number, entity = question_parameters_expr(q), entity_table(q, names)
    any_of = lambda *words: q.rlike("|".join(words))
    measure = F.when(any_of("average", "avg", "mean"), "average").when(any_of("count", "how many"), "count").otherwise("total")
    month = F.when(q.contains("last month"), F.date_format(F.add_months(F.to_date("received_at"), -1), "yyyy-MM")).otherwise("all")
    intent = F.col("intent")
    key = (F.when(intent.isin("entity_count", "entity_names"), _key(intent, entity))
           .when(intent == "top_products", _key(intent, number["top_n"]))
           .when(intent == "customers_over_n", _key(intent, comparison_expr(q), number["threshold"]))
           .when(intent == "sales", _key(intent, measure, month)).otherwise(intent))
    return questions.withColumn("intent", intent_expr(q, names)).withColumn("key", key).select("message_id", "question", "intent", "key")


def _sales_answers(purchases: DataFrame) -> DataFrame:
    """Total, number and average of purchase amounts, for each calendar month and for all time."""
    amounts = purchases.select(F.date_format("created_at", "yyyy-MM").alias("month"), B.amount_or_zero(F.col("amount")).alias("amount"))
    sums = [B.exact_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("count")]
    months = amounts.groupBy("month").agg(*sums).union(amounts.agg(*sums).select(F.lit("all"), "total", "count"))
    figures = months.withColumn("average", F.try_divide("total", "count"))
    return figures.select("month", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("number")) for m in MEASURES]))).select(
        _key("sales", F.col("measure"), F.col("month")).alias("key"), F.array(_item(F.col("measure"), F.col("number"))).alias("answer"))


def _customer_answers(purchases: DataFrame, asked: DataFrame) -> DataFrame:
    """Customers by their number of purchases, for every comparison in ``asked`` (keys customers_over_n:op:n).

    The first customers of each number are enough for any comparison: a list starts at the highest number
    that fits and goes on with lower ones. There is one list for each different number of purchases.
    """
    counts = purchases.groupBy("customer_id").agg(F.count_distinct("purchase_id").alias("n"))
    order = F.col("customer_id").asc_nulls_last()
    first = counts.withColumn("place", F.row_number().over(Window.partitionBy("n").orderBy(order))).where(F.col("place") <= MOST_CUSTOMERS)
    following = Window.orderBy(F.desc("n"), "place").rowsBetween(0, MOST_CUSTOMERS - 1)
    item = _item(F.col("customer_id"), F.col("n"))
    lists = first.withColumn("customers", F.collect_list(item).over(following)).where("place = 1").select("n", "customers")
    wanted = asked.where("intent = 'customers_over_n'").select("key").distinct().select(
        "key", F.split("key", ":")[1].alias("op"), F.split("key", ":")[2].cast("bigint").alias("limit"))
    # a comparison with an upper end stands just before the list of its own number
    points = lists.select(F.col("n").alias("at"), F.lit(1).alias("side"), "customers", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("key", "string"), ("op", "string"), ("limit", "bigint"))]).union(wanted.select(
            F.when(F.col("op") == "<", F.col("limit")).otherwise(F.lit((1 << 63) - 1)), F.lit(0), F.lit(None).cast(f"array<{ITEM}>"), "key", "op", "limit"))
    below = F.last("customers", True).over(Window.orderBy("at", "side").rowsBetween(Window.unboundedPreceding, 0))
    fits = lambda x: F.when(F.col("op") == ">", x["number"] > F.col("limit")).when(F.col("op") == ">=", x["number"] >= F.col("limit")).otherwise(True)
    return points.withColumn("customers", below).where("key is not null").select("key", F.filter("customers", fits).alias("answer"))


def answer_mailbox(bundle: Bundle, questions: DataFrame) -> DataFrame:
    """``message_id``, ``question``, ``intent`` and ``answer`` of every row of ``questions`` (which also have ``received_at``).

    An answer is a list of labels with a number or a text; it is empty where nothing is known.
    Sales of a month without purchases are 0.
    """
    t, names = bundle.tables, bundle.names()
    asked = _asked(questions, names)
    tops = B.top_products_by_revenue(t["purchase_lines"], t["products"], MOST_PRODUCTS)
    sizes = F.sequence(F.col("rank"), F.lit(MOST_PRODUCTS))  # a product is in the answer for every size from its rank on
    shared = union_all([
        B.entity_count(bundle, names).select(_key("entity_count", F.col("table")).alias("key"),
                                             F.array(_item(F.col("table"), F.col("rows"))).alias("answer")),
        B.entity_names(bundle).groupBy(_key("entity_names", F.col("table")).alias("key")).agg(
            _in_order("position", _item(F.col("table"), text=F.col("name")))),
        tops.withColumn("size", F.explode(sizes)).groupBy(_key("top_products", F.col("size")).alias("key")).agg(
            _in_order("rank", _item(F.col("label"), F.col("revenue")))),
        B.revenue_by_month(t["purchases"]).agg(_in_order("rank", _item(F.date_format("month", "yyyy-MM"), F.col("revenue")))).select(
            F.lit("highest_month").alias("key"), "answer"),
        B.overall_order_value(t["purchases"]).where("customers > 0").select(
            F.lit("average_order_value").alias("key"), F.array(_item(F.lit("overall"), F.col("overall_aov"))).alias("answer")),
        _sales_answers(t["purchases"]), _customer_answers(t["purchases"], asked),
    ])
    records = record_lookups(bundle, questions).select("message_id", F.transform(
        "details", lambda d: _item(d["column"], text=d["value"])).alias("record"))
    nothing = F.when(F.col("intent") == "sales", F.array(_item(F.split("key", ":")[1], F.lit(0.0)))).otherwise(
        F.array().cast(f"array<{ITEM}>"))
    return asked.join(shared, "key", "left").join(records, "message_id", "left").select(
        "message_id", "question", "intent", F.coalesce("record", "answer", nothing).alias("answer"))
