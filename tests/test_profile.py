import math

from pyspark.sql import types as T

from helpers import RETAIL, duck
from tablesleuth.bundle import Bundle
from tablesleuth.operators import profile as P
from tablesleuth.plans import jobs


def _exact_counts(folder):
    con = duck(folder)
    out = {}
    for t in RETAIL:
        cols = [r[0] for r in con.execute(f"DESCRIBE {t}").fetchall()]
        for c in cols:
            rows, nn, d = con.execute(f'SELECT COUNT(*), COUNT("{c}"), COUNT(DISTINCT "{c}") FROM {t}').fetchall()[0]
            out[(t, c)] = (rows, nn, d)
    return out


def test_null_and_unique_profiles_match_brute_force(spark, sf_small):
    exp = _exact_counts(sf_small)
    nulls = {(r["table"], r["column"]): r for r in jobs.column_null_profile(spark, sf_small).collect()}
    uniq = {(r["table"], r["column"]): r for r in jobs.column_unique_profile(spark, sf_small).collect()}
    assert set(nulls) == set(exp) == set(uniq)
    for k, (rows, nn, d) in exp.items():
        assert nulls[k]["rows"] == rows and nulls[k]["non_null"] == nn and nulls[k]["nulls"] == rows - nn
        assert math.isclose(nulls[k]["null_percent"], round((rows - nn) / max(1, rows) * 100, 2))
        assert uniq[k]["distinct_values"] == d, k


def _odd_bundle(spark):
    # Made-up rows for the test: all-null column, constant numbers, NaN, null words.
    s = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType()),
                      T.StructField("flag", T.IntegerType()), T.StructField("note", T.StringType()),
                      T.StructField("empty", T.StringType())])
    rows = [(1, 5.0, 0, "NULL", None), (2, 5.0, 1, " a", None), (3, float("nan"), 1, "2023-01-01", None),
            (3, 5.0, None, "x", None)]
    return Bundle(spark, {"odd": spark.createDataFrame(rows, s)})


def test_type_mix_consistency_and_histogram_on_odd_rows(spark):
    b = _odd_bundle(spark)
    stats = P.column_stats(b)
    mix = {r["column"]: r for r in P.value_type_mix(stats).collect()}
    assert mix["empty"]["all_null"] and mix["empty"]["text_share"] is None
    assert mix["flag"]["boolean_share"] == 1.0
    assert mix["note"]["datetime_share"] == 0.25 and mix["note"]["text_share"] == 0.75
    cons = {r["column"]: r for r in P.type_consistency(stats).collect()}
    assert cons["empty"]["dominant_type"] == "unknown" and cons["empty"]["consistency"] == 1.0
    assert cons["note"]["dominant_type"] == "text"
    hist = sorted((r["column"], r["bin"], r["count"], r["lower"], r["upper"]) for r in P.numeric_histogram(b).collect())
    x = [h for h in hist if h[0] == "x"]
    assert len(x) == 12 and sum(h[2] for h in x) == 3
    assert math.isclose(x[0][3], 4.5) and math.isclose(x[-1][4], 5.5)
    ids = [h for h in hist if h[0] == "id"]
    assert [h[2] for h in ids] == [1] + [0] * 5 + [1] + [0] * 4 + [2]
    samples = {r["column"]: r["sample_values"] for r in P.sample_values(b).collect()}
    assert samples["empty"] == "" and samples["note"] == " a, 2023-01-01, NULL"


def test_sample_values_sort_nothing(spark, capsys):
    rows = [(v, n, [n]) for v, n in (("b", 10), ("a", 9), ("é", None), ("b", 10), ("", 2), ("c", 10))]
    b = Bundle(spark, {"t": spark.createDataFrame(rows, "s string, n int, l array<int>"), "none": spark.createDataFrame([], "s string")})
    found = P.sample_values(b)
    assert {tuple(r) for r in found.collect()} == {("t", "s", ", a, b"), ("t", "n", "10, 2, 9"), ("t", "l", "[10], [2], [9]"), ("none", "s", "")}
    found.explain()
    assert "Window" not in capsys.readouterr().out


def test_column_counts_leave_out_example_values(spark, capsys):
    P.column_stats(_odd_bundle(spark)).explain()
    assert "Window" not in capsys.readouterr().out


def test_many_different_values_are_dealt_over_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(P, "FEW_VALUES", 20)
    monkeypatch.setattr(P, "TASK_CELLS", 10)
    df = spark.range(100).selectExpr("id", "id % 3 as few", "if(id < 60, 'x', cast(id as string)) as text",
                                     "if(id > 9, map(id % 4, 1), null) as nested", "if(id = 0, -0.0D, 0.0D) as zero")
    stats = P.column_stats(Bundle(spark, {"t": df}))
    assert {r["column"]: r["distinct_values"] for r in stats.collect()} == {"id": 100, "few": 3, "text": 41, "nested": 4, "zero": 1}
    stats.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_value_classes_of_texts_with_blanks_commas_and_zones(spark):
    texts = {"boolean": [" TRUE\t", "no", "1"], "numeric": ["1,200", ",5", "-.5e3", "i,nf", " NaN "],
             "datetime": ["2024-02-29", "2024-01-01T10:00:00.5", "2024-01-01 10:00:00+02:00", "31/12/2024", "\u00a02024-01-01"],
             "text": ["2023-02-29", "2024-01-01 25:00", "", " ", "\u00e9", "tree", "12 May", "99/99/2024"]}
    df = spark.createDataFrame([(t,) for group in texts.values() for t in group] + [(None,)], "s string")
    found = P.type_counts(Bundle(spark, {"t": df})).first()
    assert {c: found[f"n_{c}"] for c in texts} == {c: len(group) for c, group in texts.items()}
    assert (found["rows"], found["nulls"]) == (22, 1)


def test_duplicate_rows(spark):
    b = _odd_bundle(spark)
    df = spark.createDataFrame([(1, None), (1, None), (2, float("nan")), (2, float("nan")), (3, 1.0)], "a int, b double")
    r = P.duplicate_rows(Bundle(spark, {"t": df})).collect()[0]
    assert (r["rows"], r["distinct_rows"], r["repeated_rows"], r["groups"]) == (5, 3, 2, 2)
    assert P.duplicate_rows(b).collect()[0]["repeated_rows"] == 0


def test_preview_json_and_storage_estimate(spark):
    import json
    from tablesleuth.operators import preview as PV
    # Made-up rows for the test: NaN, infinity, a timestamp with a fraction and nulls.
    import datetime as dt
    df = spark.createDataFrame(
        [(2, float("nan"), dt.datetime(2024, 1, 1, 10, 0, 0, 500000), "é"), (1, float("inf"), None, None),
         (None, 1.5, dt.datetime(2024, 1, 2), "b")],
        "k int, x double, ts timestamp_ntz, s string")
    b = Bundle(spark, {"t": df})
    rows = sorted(PV.table_preview(b).collect(), key=lambda r: r["row_number"])
    objs = [json.loads(r["row_json"]) for r in rows]
    assert [o["k"] for o in objs] == [None, 1, 2]
    assert objs[1]["x"] is None and objs[2]["x"] is None and objs[0]["x"] == 1.5
    assert objs[2]["ts"] == "2024-01-01T10:00:00.500000" and objs[0]["ts"] == "2024-01-02T00:00:00"
    assert objs[1]["s"] is None and objs[2]["s"] == "é"
    est = PV.storage_estimate(PV.table_preview(b), P.table_row_counts(b)).collect()[0]
    mean_len = sum(len(r["row_json"]) for r in rows) / 3
    assert est["row_bytes"] == max(32.0, mean_len) and est["estimated_bytes"] == 3 * est["row_bytes"]


def test_approx_unique_within_five_percent(spark, sf_mid):
    ex = {(r["table"], r["column"]): r for r in jobs.column_unique_profile(spark, sf_mid).collect()}
    ap = {(r["table"], r["column"]): r for r in jobs.approx_unique_profile(spark, sf_mid).collect()}
    assert ap.keys() == ex.keys()
    for k, e in ex.items():
        assert ap[k]["non_null"] == e["non_null"]
        assert abs(ap[k]["distinct_estimate"] - e["distinct_values"]) <= 0.05 * e["distinct_values"], k
