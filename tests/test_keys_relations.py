from tablesleuth.bundle import Bundle
from tablesleuth.operators import keys, profile
from tablesleuth.operators import relations as R
from tablesleuth.plans.analysis import BundleAnalysis
from tablesleuth.plans import jobs


def test_keys_on_made_up_tables(spark):
    # Made-up tables for the test: an empty table, a composite key, "12.0" texts.
    t = {
        "empty_things": spark.createDataFrame([], "thing_id bigint, name string"),
        "links": spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "left_id int, right_id int, v string"),
        "codes": spark.createDataFrame([("12.0", "x"), ("13", "y")], "code string, label string"),
    }
    a = BundleAnalysis(Bundle(spark, t))
    pk = {(r["table"], r["column"]): r["kind"] for r in a.pk.collect()}
    assert ("empty_things", "thing_id") not in pk
    assert pk[("links", "left_id")] == "composite" and pk[("links", "right_id")] == "composite"
    assert pk[("codes", "code")] == "any" and pk[("codes", "label")] == "any"


def test_foreign_keys_on_retail_bundle(spark, sf_mid):
    a = BundleAnalysis(Bundle.from_parquet(spark, sf_mid))
    fk = {(r["child_table"], r["child_column"]): (r["parent_table"], r["parent_column"], r["confidence"])
          for r in a.foreign_keys.collect()}
    assert fk[("stocks", "store_id")][:2] == ("stores", "store_id")
    assert fk[("staffs", "store_id")][:2] == ("stores", "store_id")
    assert fk[("purchase_lines", "product_id")] == ("products", "product_id", 0.986)
    sfk = {(r["child_table"], r["child_column"]): r for r in a.semantic_foreign_keys.collect()}
    assert sfk[("purchases", "customer_id")]["confidence"] == 1.0
    assert sfk[("purchases", "customer_id")]["semantic_adjustment"] == 0.08
    ov = {(r["child_table"], r["child_column"], r["parent_table"], r["parent_column"]): r for r in a.overlap.collect()}
    o = ov[("purchases", "customer_id", "customers", "customer_id")]
    assert o["matched"] <= o["child_distinct"] and 0.8 < o["overlap"] < 1.0


def test_sampled_overlap_is_exact_for_small_columns(spark, sf_small):
    a = BundleAnalysis(Bundle.from_parquet(spark, sf_small))
    exact = {(r["child_table"], r["child_column"], r["parent_table"], r["parent_column"]): r["overlap"]
             for r in a.overlap.collect()}
    est = {(r["child_table"], r["child_column"], r["parent_table"], r["parent_column"]): r["overlap_estimate"]
           for r in R.sampled_overlap(a.bundle, a.pk_rows).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) < 1e-12 for k in est)


def test_edge_layers_with_cycle():
    rows = R.edge_layers(["a", "b", "c", "d", "e"], [("a", "b"), ("b", "c"), ("d", "e"), ("e", "d"), ("a", "c")])
    got = {t: (layer, settled) for t, layer, settled in rows}
    assert got["a"] == (0, True) and got["b"] == (1, True) and got["c"] == (2, True)
    assert got["d"] == (0, False) and got["e"] == (0, False)


def test_orphan_references_count_dangling_rows(spark, sf_small):
    df = jobs.orphan_references(spark, sf_small)
    r = {(x["child_table"], x["child_column"]): x for x in df.collect()}
    p = r[("purchases", "customer_id")]
    assert p["orphan_rows"] > 0 and p["orphan_rows"] <= p["child_rows"]


def test_key_pairs_are_dealt_over_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(keys, "TASK_CELLS", 10)
    bundle = Bundle(spark, {"t": spark.range(60).selectExpr("id div 10 as a_id", "id % 10 as b_id", "id % 2 as c_id")})
    found = keys.composite_keys(bundle, profile.column_stats(bundle))
    assert [tuple(r) for r in found.collect()] == [("t", "a_id", "b_id", 60, 60)]
    found.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_overlap_of_more_columns_than_one_number_holds(spark, monkeypatch, capsys):
    monkeypatch.setattr(R, "COLUMNS_PER_NUMBER", 2)
    parent = spark.createDataFrame([("1",), (" 2",), (None,)], "b_id string")
    child = spark.range(5).selectExpr("id as a_id", "cast(id % 2 as double) as b_id", "cast(null as int) as c_id")
    bundle = Bundle(spark, {"b": parent, "a": child})
    found = R.fk_overlap(bundle, R.KeyTexts(bundle, [("b", "b_id"), ("a", "a_id"), ("a", "c_id")]))
    assert {tuple(r) for r in found.collect()} == {
        ("b", "b_id", "a", "a_id", 2, 5, 2, 1.0), ("b", "b_id", "a", "c_id", 2, 0, 0, 0.0),
        ("a", "a_id", "b", "b_id", 5, 2, 2, 0.4), ("a", "b_id", "b", "b_id", 2, 2, 1, 0.5)}
    found.explain()
    assert "Join" not in capsys.readouterr().out
