"""Answers to a whole mailbox against the queries that answer one question; the questions are made up."""

import datetime as dt

import pytest

from tablesleuth.bundle import Bundle
from tablesleuth.operators import business as B
from tablesleuth.plans import mailbox


@pytest.fixture(scope="module")
def bundle(spark, sf_small):
    return Bundle.from_parquet(spark, sf_small)


def answers(bundle, questions, day=dt.datetime(2025, 3, 9)):
    asked = bundle.spark.createDataFrame([(str(k), q, day) for k, q in enumerate(questions)],
                                         "message_id string, question string, received_at timestamp_ntz")
    found = {r["message_id"]: r for r in mailbox.answer_mailbox(bundle, asked).collect()}
    assert len(found) == len(questions)
    return [(found[str(k)]["intent"], [tuple(x) for x in found[str(k)]["answer"]]) for k in range(len(questions))]


def test_customers_for_every_comparison(spark, bundle):
    purchases = bundle["purchases"]
    asked = {"more than 2": (">", 2), "at least 2": (">=", 2), "at least 900": (">=", 900), "more than 0": (">", 0)}
    found = answers(bundle, [f"Which customers have {words} orders?" for words in asked])
    for (op, n), (intent, answer) in zip(asked.values(), found, strict=True):
        rows = B.customers_over_n_orders(purchases, bundle["customers"], n, op).orderBy("rank").collect()
        assert intent == "customers_over_n"
        assert answer == [(None if r["customer_id"] is None else str(r["customer_id"]), float(r["order_count"]), None) for r in rows]


def test_upper_limits_start_below_the_number(spark, bundle):
    asked = spark.createDataFrame([("customers_over_n", f"customers_over_n:<:{n}") for n in (1, 2, 3, 10**6)], "intent string, key string")
    found = {r["key"]: [(x["label"], x["number"]) for x in r["answer"] or []] for r in mailbox._customer_answers(bundle["purchases"], asked).collect()}
    for n in (1, 2, 3, 10**6):
        rows = B.customers_over_n_orders(bundle["purchases"], bundle["customers"], n, "<").orderBy("rank").collect()
        assert found[f"customers_over_n:<:{n}"] == [(None if r["customer_id"] is None else str(r["customer_id"]), float(r["order_count"])) for r in rows]


def test_other_questions(spark, bundle):
    purchases = bundle["purchases"]
    found = answers(bundle, ["How many stores do we have?", "What are the top 3 products by revenue?", "What were sales last month?",
                             "What is the average of sales last month?", "Total sales?", "Which month had the highest revenue?",
                             "What is the average order value per customer?", "List the brand names", "Good morning", "email of customer 1?"])
    tops = B.top_products_by_revenue(bundle["purchase_lines"], bundle["products"], 3).orderBy("rank").collect()
    month = B.sales_last_month(purchases, dt.datetime(2025, 3, 9)).first()
    total = B.sales_summary(bundle["purchase_lines"], purchases).first()["amount_total"]
    months = B.revenue_by_month(purchases).orderBy("rank").collect()
    names = B.entity_names(bundle).where("table = 'brands'").orderBy("position").collect()
    about = lambda x: pytest.approx(x, rel=1e-9)
    assert found == [
        ("entity_count", [("stores", bundle["stores"].count(), None)]),
        ("top_products", [(r["label"], r["revenue"], None) for r in tops]),
        ("sales", [("total", about(month["total"]), None)]),
        ("sales", [("average", about(month["total"] / month["purchases"]), None)]),
        ("sales", [("total", about(total), None)]),
        ("highest_month", [(f"{r['month']:%Y-%m}", r["revenue"], None) for r in months]),
        ("average_order_value", [("overall", about(B.aov_per_customer(purchases).first()["overall_aov"]), None)]),
        ("entity_names", [("brands", None, r["name"]) for r in names]), ("unknown", []), ("entity_lookup", [])]
    assert answers(bundle, ["How many sales last month?"], dt.datetime(1999, 1, 1)) == [("sales", [("count", 0.0, None)])]
