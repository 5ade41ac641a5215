import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesleuth.functions import names as N
from tablesleuth.functions.text import key_text, parse_datetime, parse_number, value_class


def test_parse_number(spark):
    vals = ["12.5", " -3 ", "1e3", ".5", "5.", "nan", "-Infinity", "inf", "1,234.50", "$12", "unknown", "N/A", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r["x"] for r in df.select(parse_number(F.col("v")).alias("x")).collect()]
    assert got[:5] == [12.5, -3.0, 1000.0, 0.5, 5.0]
    assert got[5] != got[5]
    assert got[6] == float("-inf") and got[7] == float("inf")
    assert got[8:] == [None] * 6


def test_parse_datetime(spark):
    vals = ["2023-01-04 16:43:43", "2023-01-04T16:43:43Z", "2023-01-04T18:43:43+02:00", "2023-01-04",
            "04/01/2023", "12/31/2023", "2023-02-30", "not-a-date", "2023-01-04 16:43", "2023-01-04 16:43:43.25", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r["x"] for r in df.select(parse_datetime(F.col("v")).alias("x")).collect()]
    assert got[0] == dt.datetime(2023, 1, 4, 16, 43, 43)
    assert got[1] == dt.datetime(2023, 1, 4, 16, 43, 43)
    assert got[2] == dt.datetime(2023, 1, 4, 16, 43, 43)
    assert got[3] == dt.datetime(2023, 1, 4)
    assert got[4] == dt.datetime(2023, 1, 4)
    assert got[5] == dt.datetime(2023, 12, 31)
    assert got[6] is None and got[7] is None
    assert got[8] == dt.datetime(2023, 1, 4, 16, 43)
    assert got[9] == dt.datetime(2023, 1, 4, 16, 43, 43, 250000)
    assert got[10] is None


def test_value_class(spark):
    vals = ["yes", "0", "1,234", "NaN", "2023-01-01", "31/12/2023", "hello", " TRUE "]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r["c"] for r in df.select(value_class(F.col("v")).alias("c")).collect()]
    assert got == ["boolean", "boolean", "numeric", "numeric", "datetime", "datetime", "text", "boolean"]


def test_key_text(spark):
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("d", T.DoubleType()),
                           T.StructField("i", T.LongType())])
    rows = [(" 12.0 ", 12.0, 12), ("NULL", float("nan"), None), ("Abc", 12.5, -3), ("", None, 0)]
    df = spark.createDataFrame(rows, schema)
    got = df.select(key_text(F.col("s"), T.StringType()).alias("s"), key_text(F.col("d"), T.DoubleType()).alias("d"),
                    key_text(F.col("i"), T.LongType()).alias("i")).collect()
    assert [tuple(r) for r in got] == [("12", "12", "12"), (None, None, None), ("Abc", "12.5", "-3"), (None, None, "0")]


def test_naming_rules(spark):
    df = spark.createDataFrame([("categories",), ("order_items",), ("dim_customer_data",), ("ss",), ("address",)], "t string")
    got = df.select(N.singular(F.col("t")).alias("s"), N.entity_core(F.col("t")).alias("c")).collect()
    assert [r["s"] for r in got] == ["category", "order_item", "dim_customer_data", "ss", "address"]
    assert [r["c"] for r in got] == ["categories", "items", "customer", "ss", "address"]
    al = df.where("t = 'order_items'").select(F.array_sort(N.table_aliases(F.col("t"))).alias("a")).collect()[0]["a"]
    assert set(al) == {"order_items", "order_item", "orderitems", "orderitem", "order", "items", "item"}
