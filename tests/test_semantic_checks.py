from tablesleuth.bundle import Bundle
from tablesleuth.operators import checks as C
from tablesleuth.operators import semantic as S


def _catalog(spark):
    # Made-up schemas for the test.
    t = {
        "order_items": spark.createDataFrame([], "item_id bigint, order_id bigint, quantity int, unit_price double, "
                                                 "discount double, paid_at string, created_at timestamp_ntz"),
        "customers": spark.createDataFrame([], "customer_id bigint, country string, email string"),
        "stocks": spark.createDataFrame([], "store_id int, quantity int"),
    }
    return Bundle(spark, t).catalog()


def test_roles_and_entities(spark):
    cat = _catalog(spark)
    roles = {(r["table"], r["column"]): r for r in S.column_roles(cat).collect()}
    assert roles[("order_items", "quantity")]["role"] == "measure"
    assert roles[("order_items", "quantity")]["source"] == "override"
    assert roles[("order_items", "discount")]["role"] == "measure"
    assert roles[("order_items", "discount")]["confidence"] == 0.78
    assert roles[("order_items", "paid_at")]["role"] == "business_key"
    assert roles[("order_items", "created_at")]["confidence"] == 0.84
    assert roles[("customers", "country")]["role"] == "measure"
    assert roles[("customers", "email")]["role"] == "pii"
    assert roles[("stocks", "quantity")]["confidence"] == 1.0
    ents = {r["table"]: (r["entity"], r["confidence"]) for r in S.table_entities(cat).collect()}
    assert ents["customers"] == ("customer", 1.0)
    assert ents["order_items"] == ("order", 0.82)
    assert ents["stocks"] == ("unknown", 0.0)


def test_suggestions_and_ambiguities(spark):
    cat = _catalog(spark)
    sug = {(r["table"], r["column"]): r for r in S.role_suggestions(cat).collect()}
    c = sug[("order_items", "order_id")]["candidates"]
    assert c[0]["role"] == "business_key" and c[0]["score"] == 0.78
    assert [x["role"] for x in c] == ["business_key", "foreign_key", "attribute"]
    amb = {(r["table"], r["column"]) for r in S.role_ambiguities(S.role_suggestions(cat)).collect()}
    assert ("order_items", "order_id") in amb


def test_constraint_checks(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([("a@b.com", "shipped", 5), ("bad email", " Shipped", 2000), ("c@d.org ", "PAID", None),
                                (None, "delivered", -1)], "email string, order_status string, quantity int")
    b = Bundle(spark, {"t": df})
    rx = C.check_regex(b, {"table_pattern": "*", "column_pattern": "*email*",
                           "regex": r"^[\w\.-]+@[\w\.-]+\.[A-Za-z]{2,}$", "max_mismatch_percent": 20.0}).collect()[0]
    assert abs(rx["mismatch_percent"] - 200 / 3) < 1e-9 and rx["violated"]
    assert rx["message"] == "t.email regex mismatch 66.67% exceeds allowed 20.00%."
    av = C.check_allowed_values(b, {"column_pattern": "*status*", "values": ["shipped", "delivered"],
                                    "max_invalid_percent": 40.0}).collect()[0]
    assert av["invalid_percent"] == 50.0 and av["violated"]
    rg = C.check_range(b, {"column_pattern": "*quantity*", "min": 0, "max": 1000,
                           "max_out_of_range_percent": 0.0}).collect()[0]
    assert abs(rg["out_percent"] - 200 / 3) < 1e-9
    assert rg["message"] == "t.quantity out-of-range ratio 66.67% exceeds allowed 0.00%"
    bad = C.check_regex(b, {"column_pattern": "*email*", "regex": "([a-z"}).collect()[0]
    assert bad["severity"] == "warning" and bad["column"] is None


def test_labels_and_domains(spark):
    cat = _catalog(spark)
    lab = {(r["table"], r["column"]): r["label"] for r in S.column_labels(cat).collect()}
    assert lab[("order_items", "order_id")] == "identifier"
    assert lab[("order_items", "created_at")] == "time dimension"
    assert lab[("order_items", "unit_price")] == "financial metric"
    dom = {r["table"]: r["domain"] for r in S.table_domains(cat).collect()}
    assert dom == {"order_items": "sales", "customers": "sales", "stocks": "production"}
