from pyspark.sql import functions as F

from tablesleuth.bundle import Bundle
from tablesleuth.operators import faults as FT
from tablesleuth.plans import jobs
from tablesleuth.plans.analysis import BundleAnalysis


def test_injected_faults_lower_quality_and_raise_issues(spark, sf_small):
    clean = Bundle.from_parquet(spark, sf_small, ["customers", "purchases"])
    no_mail = [FT.CellFault("no_mail", "customers", "email", None, 0.0, 0.5)]
    dirty_customers = FT.damage_cells(clean["customers"], "customers", faults=no_mail, repeated=0.2)
    dirty = clean.with_table("customers", dirty_customers)
    before = {r["table"]: r["quality_score"] for r in BundleAnalysis(clean).quality.collect()}
    a = BundleAnalysis(dirty)
    after = {r["table"]: r["quality_score"] for r in a.quality.collect()}
    assert after["customers"] < before["customers"]
    rules = {(r["table"], r["column"], r["rule"]) for r in a.issues.collect()}
    assert ("customers", "email", "missingness") in rules
    assert dirty_customers.count() > clean["customers"].count()
    again = FT.damage_cells(clean["customers"].repartition(3), "customers", faults=no_mail, repeated=0.2)
    ids = [{r["customer_id"] for r in f.where(F.col("email").isNull()).collect()} for f in (dirty_customers, again)]
    assert ids[0] == ids[1]


def test_listed_faults_are_those_of_the_copies(spark, sf_small, tmp_path):
    spark.conf.set("spark.tablesleuth.outputDir", str(tmp_path))
    try:
        faults = jobs.inject_quality_faults(spark, sf_small).collect()
        orphans = {r["purchase_id"]: r for r in jobs.inject_schema_faults(spark, sf_small).collect()}
    finally:
        spark.conf.unset("spark.tablesleuth.outputDir")
    [damaged] = (tmp_path / "quality_faults").iterdir()
    for name in ("customers", "purchases", "payments"):
        old, new = (spark.read.parquet(f"{folder}/{name}.parquet") for folder in (sf_small, damaged))
        own = [f for f in faults if f["table"] == name]
        expected = {}
        for row in old.collect():
            cells = row.asDict()
            for f in own:
                if f["row_id"] == row[0] and f["column"]:
                    assert f["before"] == row[f["column"]]
                    cells[f["column"]] = f["after"]
            expected[str(cells)] = expected.get(str(cells), 0) + 1
        got = {}
        for row in new.collect():
            got[str(row.asDict())] = got.get(str(row.asDict()), 0) + 1
        assert got.keys() == expected.keys()
        assert sum(got.values()) - sum(expected.values()) == sum(f["fault"] == "repeat" for f in own)
    assert len({(f["fault"], f["row_id"]) for f in faults}) == len(faults)
    amounts = [{f["row_id"] for f in faults if f["fault"] == fault} for fault in ("null_amount", "bad_amount")]
    assert amounts[0] and amounts[1] and not amounts[0] & amounts[1]

    [broken] = (tmp_path / "schema_faults").iterdir()
    customers = {r[0] for r in spark.read.parquet(f"{sf_small}/customers.parquet").select("customer_id").collect()}
    assert orphans and not {r["customer_after"] for r in orphans.values()} & customers
    new = {r["purchase_id"]: r["customer_id"] for r in spark.read.parquet(f"{broken}/purchases.parquet").collect()}
    for r in spark.read.parquet(f"{sf_small}/purchases.parquet").collect():
        change = orphans.get(r["purchase_id"])
        assert new[r["purchase_id"]] == (change["customer_after"] if change else r["customer_id"])
    assert "purchase_ref" in spark.read.parquet(f"{broken}/payments.parquet").columns
    sessions = Bundle(spark, {"sessions": spark.read.parquet(f"{broken}/sessions.parquet")})
    assert sessions["sessions"].count() == len(customers) and BundleAnalysis(sessions).pk.count() == 0
