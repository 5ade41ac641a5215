"""Business queries against their reference SQL run by DuckDB on the same files."""

import pytest

from helpers import assert_same, duck, duck_rows
from tablesleuth.operators import business, profile, temporal
from tablesleuth.plans import jobs

CASES = [
    ("table_row_counts", jobs.table_row_counts, profile.TABLE_ROW_COUNTS_SQL),
    ("late_arrivals", jobs.late_arrivals, temporal.LATE_ARRIVALS_SQL),
    ("coerce_numeric", jobs.coerce_numeric, business.COERCE_NUMERIC_SQL),
    ("finite_or_null", jobs.finite_or_null, business.FINITE_OR_NULL_SQL),
    ("entity_count", jobs.entity_count, business.ENTITY_COUNT_SQL),
    ("distinct_entity_count", jobs.distinct_entity_count, business.DISTINCT_ENTITY_COUNT_SQL),
    ("entity_lookup", jobs.entity_lookup, business.ENTITY_LOOKUP_SQL),
    ("sales_summary", jobs.sales_summary, business.SALES_SUMMARY_SQL),
    ("sales_last_month", jobs.sales_last_month, business.SALES_LAST_MONTH_SQL),
    ("revenue_by_month", jobs.revenue_by_month, business.REVENUE_BY_MONTH_SQL),
    ("top_products_by_revenue", jobs.top_products_by_revenue, business.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("top_products_net_revenue", jobs.top_products_net_revenue, business.TOP_PRODUCTS_NET_REVENUE_SQL),
    ("aov_per_customer", jobs.aov_per_customer, business.AOV_PER_CUSTOMER_SQL),
    ("aov_per_customer_items", jobs.aov_per_customer_items, business.AOV_PER_CUSTOMER_ITEMS_SQL),
    ("customers_over_n_orders", jobs.customers_over_n_orders, business.CUSTOMERS_OVER_N_ORDERS_SQL),
    ("payment_coverage", jobs.payment_coverage, business.PAYMENT_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, sf_mid, name, job, sql):
    df = job(spark, sf_mid)
    got = [r.asDict() for r in df.collect()]
    exp = duck_rows(duck(sf_mid), sql)
    assert_same(got, exp, df.columns)


def test_event_gaps_match_global_lag(spark, sf_mid):
    df = jobs.event_gaps(spark, sf_mid).where("`table` = 'purchases'")
    got = [r.asDict() for r in df.collect()]
    exp = duck_rows(duck(sf_mid), temporal.PURCHASE_EVENT_GAPS_SQL)
    assert_same(got, exp, ["table", "column", "ts", "previous_ts", "gap_days"])
