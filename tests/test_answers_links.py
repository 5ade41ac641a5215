import datetime as dt

from tablesleuth.bundle import Bundle
from tablesleuth.operators import profile as P
from tablesleuth.operators import relations as R


def _shop(spark):
    # Made-up tables for the test.
    return Bundle(spark, {
        "customers": spark.createDataFrame([(1, " Ann ", "a@example.com"), (2, None, "b@example.com")],
                                           "customer_id long, customer_name string, email string"),
        "staffs": spark.createDataFrame([(1, "Eve", "555")], "staff_id int, first_name string, phone string"),
        "purchases": spark.createDataFrame(
            [(1, 1, "10", dt.datetime(2024, 1, 5)), (2, 1, "20", dt.datetime(2024, 2, 5)), (3, 2, "60", dt.datetime(2024, 2, 6))],
            "purchase_id long, customer_id long, amount string, created_at timestamp_ntz"),
        "purchase_lines": spark.createDataFrame([(1, 1, 2.0)], "purchase_id long, quantity int, list_price double")})


def test_many_to_many_links(spark):
    lines = spark.createDataFrame([(1, 1, 5), (1, 1, 5), (1, 2, 5), (2, 1, 5), (None, 3, 5)], "a_id int, b_id int, n int")
    edges = spark.createDataFrame([("t", "a_id", "a", "a_id"), ("t", "b_id", "b", "b_id")],
                                  "child_table string, child_column string, parent_table string, parent_column string")
    [row] = R.many_to_many_links(Bundle(spark, {"t": lines}), edges).collect()
    assert tuple(row) == ("t", "a_id", "a", "b_id", "b", 3, 2, 2, "many-to-many", True)
    more = lines.union(spark.createDataFrame([(1, 1, 6)], lines.schema)).where("a_id = 1")
    [row] = R.many_to_many_links(Bundle(spark, {"t": more}), edges).collect()
    assert tuple(row)[5:] == (2, 2, 1, "one-to-many", False)
    assert R.many_to_many_links(Bundle(spark, {"t": lines}), edges.limit(0)).count() == 0


def test_type_counts_equal_the_full_profile(spark, sf_small):
    bundle = Bundle.from_parquet(spark, sf_small)
    stats = P.column_stats(bundle)
    rows = stats.collect()
    assert "ReusedExchange" in stats._jdf.queryExecution().executedPlan().toString()
    columns = ["table", "column", "rows", "non_null", "nulls", "n_numeric", "n_datetime", "n_boolean", "n_text"]
    assert {tuple(r[c] for c in columns) for r in rows} == {tuple(r[c] for c in columns) for r in P.type_counts(bundle).collect()}
