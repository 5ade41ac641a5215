"""Ready business queries over the retail bundle: counts, names, lookups,
sales totals, monthly revenue, top products, average order value and
frequent customers, plus the text coercions they rely on.

Aggregations are pushed below joins wherever the result allows it, so large
fact tables are reduced before any shuffle join, and top-N answers use
``orderBy().limit()`` (a bounded ``TakeOrderedAndProject``) before joining
names in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..bundle import Bundle
from ..functions.text import NULL_WORDS_CSV, is_integral_type, parse_datetime, parse_number, utrim
from .frames import col_of, global_rank, union_all

ENTITY_TABLES = ("stores", "staffs", "brands", "categories", "products", "customers")
NAME_COLUMNS = {
    "stores": "store_name", "staffs": "first_name", "brands": "brand_name",
    "categories": "category_name", "products": "product_name", "customers": "customer_name",
}


def amount_or_zero(c) -> F.Column:
    return F.coalesce(parse_number(c), F.lit(0.0))


def coerce_numeric(purchases: DataFrame, column: str = "amount") -> DataFrame:
    g = purchases.groupBy(F.col(column).alias("raw_amount")).agg(F.count(F.lit(1)).alias("rows"))
    amt = parse_number(F.col("raw_amount"))
    return g.select("raw_amount", amt.alias("amount"), amt.isNotNull().alias("readable"), "rows")


def coerce_datetime(frames: list[tuple[str, str, DataFrame]]) -> DataFrame:
    parts = []
    for table, column, df in frames:
        g = df.where(col_of(column).isNotNull()).groupBy(col_of(column).cast("string").alias("raw")) \
            .agg(F.count(F.lit(1)).alias("rows"))
        parts.append(g.select(F.lit(table).alias("table"), F.lit(column).alias("column"), "raw",
                              parse_datetime(F.col("raw")).alias("parsed"), "rows"))
    return union_all(parts)


def finite_or_null(payments: DataFrame) -> DataFrame:
    a = F.col("amount")
    bad = F.isnan(a) | (F.abs(a) == float("inf"))
    return payments.select("payment_id", F.when(bad, F.lit(None).cast("double")).otherwise(a).alias("amount"),
                           (a.isNotNull() & bad).alias("replaced"))


def entity_count(bundle: Bundle, tables=ENTITY_TABLES) -> DataFrame:
    return union_all([bundle[t].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows")
                      for t in tables if t in bundle.tables])


def distinct_entity_count(bundle: Bundle, tables=("staffs", "customers", "products")) -> DataFrame:
    hints = ("employee_id", "emp_id", "staff_id", "id")
    parts = []
    for t in tables:
        df = bundle[t]
        idc = next((c for c in df.columns if any(h in c.lower() for h in hints)), None)
        if idc is None:
            parts.append(df.agg(F.count(F.lit(1)).alias("distinct_ids")).select(
                F.lit(t).alias("table"), F.lit(None).cast("string").alias("id_column"), "distinct_ids"))
        else:
            parts.append(df.agg(F.count_distinct(col_of(idc)).alias("distinct_ids")).select(
                F.lit(t).alias("table"), F.lit(idc).alias("id_column"), "distinct_ids"))
    return union_all(parts)


def clean_name(c) -> F.Column:
    t = utrim(c)
    return F.when(t.isNull() | (t == "") | F.lower(t).isin(*NULL_WORDS_CSV), F.lit(None)).otherwise(t)


def entity_names(bundle: Bundle, names: dict[str, str] = NAME_COLUMNS, limit: int = 20) -> DataFrame:
    """First ``limit`` distinct clean names per table in order of their first key.

    Each table's names are reduced with ``orderBy().limit()`` (a per-task
    top-k merged once), so no task ever sorts all names of a table.
    """
    parts = []
    for t, ncol in names.items():
        if t not in bundle.tables:
            continue
        df = bundle[t]
        key = df.columns[0]
        g = df.select(clean_name(col_of(ncol)).alias("name"), col_of(key).alias("k")).where(F.col("name").isNotNull()) \
            .groupBy("name").agg(F.min("k").alias("k"))
        order = [F.col("k").asc_nulls_last(), F.col("name").cast("binary")]
        top = g.orderBy(*order).limit(limit)
        w = Window.orderBy(*order)
        parts.append(top.withColumn("position", F.row_number().over(w))
                     .select(F.lit(t).alias("table"), F.col("position").cast("int"), "name"))
    return union_all(parts)


def entity_lookup(customers: DataFrame, entity_id: int = 100001,
                  columns=("customer_id", "customer_name", "email", "phone", "country", "created_at")) -> DataFrame:
    key = F.col(columns[0])
    if not is_integral_type(customers.schema[columns[0]].dataType):
        key = key.try_cast("double")
    return customers.where(key == F.lit(entity_id)).select(*columns)


def sales_summary(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    lv = F.coalesce(F.col("list_price"), F.lit(0.0)) * F.coalesce(F.col("quantity"), F.lit(0))
    la = lines.agg(F.sum(lv).alias("line_total"), F.count(F.lit(1)).alias("lines"))
    pa = purchases.agg(F.sum(amount_or_zero(F.col("amount"))).alias("amount_total"), F.count(F.lit(1)).alias("purchases"))
    return la.crossJoin(pa).select(
        F.coalesce("line_total", F.lit(0.0)).alias("line_total"),
        F.try_divide(F.col("line_total"), F.col("lines")).alias("line_average"), "lines",
        F.coalesce("amount_total", F.lit(0.0)).alias("amount_total"),
        F.try_divide(F.col("amount_total"), F.col("purchases")).alias("amount_average"), "purchases")


def exact_sum(value: F.Column) -> F.Column:
    """Sum that doesn't depend on the order of its rows, so that ranks by it never change between runs."""
    return F.sum(value.try_cast("decimal(28,10)")).cast("double")


def month_window(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    end = dt.datetime(as_of.year, as_of.month, 1)
    start = dt.datetime(end.year - 1, 12, 1) if end.month == 1 else dt.datetime(end.year, end.month - 1, 1)
    return start, end


def sales_last_month(purchases: DataFrame, as_of: dt.datetime = dt.datetime(2025, 12, 15)) -> DataFrame:
    start, end = month_window(as_of)
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    w = purchases.where((F.col("created_at") >= s) & (F.col("created_at") < e))
    return w.agg(F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum(amount_or_zero(F.col("amount"))), F.lit(0.0)).alias("total")) \
        .select(s.alias("month_start"), e.alias("month_end"), "purchases", "total")


def revenue_by_month(purchases: DataFrame) -> DataFrame:
    m = purchases.select(F.date_trunc("month", "created_at").cast("timestamp_ntz").alias("month"),
                         amount_or_zero(F.col("amount")).alias("amt"))
    g = m.where(F.col("month").isNotNull()).groupBy("month").agg(F.count(F.lit(1)).alias("purchases"), exact_sum(F.col("amt")).alias("revenue"))
    w = Window.orderBy(F.desc("revenue"), "month")
    return g.withColumn("rank", F.row_number().over(w))


def _clamp_n(n: int) -> int:
    return max(1, min(25, int(n)))


def _with_details(top: DataFrame, table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``top``, a frame of a few rows, with the least value of each of ``columns`` in the rows of its key.

    The large ``table`` meets the broadcast keys in an inner join, so it is neither sorted nor shuffled.
    """
    found = table.select(key, *columns).join(F.broadcast(top.select(key)), key) \
        .groupBy(key).agg(*[F.min(c).alias(c) for c in columns])
    return top.join(found, key, "left")


def _with_names(top: DataFrame, products: DataFrame) -> DataFrame:
    """Attach product names to a top-N frame (at most 25 rows)."""
    return _with_details(top, products, "product_id", ["product_name"])


def top_products_by_revenue(lines: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    n = _clamp_n(n)
    rev = lines.groupBy("product_id").agg(
        exact_sum(F.coalesce(F.col("list_price"), F.lit(0.0)) * F.coalesce(F.col("quantity"), F.lit(0))).alias("revenue"))
    order = [F.desc("revenue"), F.asc("product_id")]
    j = _with_names(rev.orderBy(*order).limit(n), products)
    w = Window.orderBy(*order)
    return j.select(F.row_number().over(w).alias("rank"), "product_id",
                    F.coalesce(F.col("product_name"), F.col("product_id").cast("string")).alias("label"), "revenue")


def net_line_value() -> F.Column:
    return F.col("quantity") * F.col("list_price") * (1 - F.coalesce(F.col("discount"), F.lit(0.0)))


def top_products_net_revenue(lines: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    n = _clamp_n(n)
    rev = lines.groupBy("product_id").agg(exact_sum(net_line_value()).alias("revenue"))
    order = [F.desc_nulls_last("revenue"), F.asc("product_id")]
    j = _with_names(rev.orderBy(*order).limit(n), products)
    w = Window.orderBy(*order)
    return j.select(F.row_number().over(w).alias("rank"), "product_id", "product_name", "revenue")


def _customer_orders(purchases: DataFrame) -> DataFrame:
    """Number and total value of the orders of every known customer."""
    p = purchases.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "purchase_id", amount_or_zero(F.col("amount")).alias("amt"))
    orders = p.groupBy("customer_id", "purchase_id").agg(exact_sum(F.col("amt")).alias("order_value"))
    return orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), exact_sum(F.col("order_value")).alias("total"))


def _overall(customers: DataFrame) -> DataFrame:
    return customers.agg(F.try_divide(exact_sum(F.col("total")), F.sum("orders")).alias("overall_aov"), F.count(F.lit(1)).alias("customers"))


def overall_order_value(purchases: DataFrame) -> DataFrame:
    """Mean value of all orders (``overall_aov``) and the number of customers."""
    return _overall(_customer_orders(purchases))


def aov_per_customer(purchases: DataFrame) -> DataFrame:
    """Mean order value per customer, ranked over all customers."""
    ranked = global_rank(_customer_orders(purchases).withColumn("avg_order_value", F.col("total") / F.col("orders")),
                         [F.desc("avg_order_value"), F.asc("customer_id")])
    return ranked.join(F.broadcast(_overall(ranked))).select(  # one row
        "customer_id", "orders", "avg_order_value", "rank", "overall_aov", "customers")


def aov_per_customer_items(purchases: DataFrame, lines: DataFrame, top: int = 50) -> DataFrame:
    """Order value over purchases joined to their lines, every row pair counted.

    Both sides are reduced to one row per purchase id before the join: a
    purchase row repeated k times multiplies its lines' sum by k.
    """
    p = purchases.groupBy("purchase_id", "customer_id").agg(F.count(F.lit(1)).alias("k"))
    lsum = lines.groupBy("purchase_id").agg(exact_sum(net_line_value()).alias("s"), F.count(net_line_value()).alias("nn"))
    j = p.join(lsum, "purchase_id")
    j = j.select("customer_id", "purchase_id", F.when(F.col("nn") > 0, F.col("s") * F.col("k")).alias("order_value"))
    per = j.groupBy("customer_id").agg(
        F.try_divide(exact_sum(F.col("order_value")), F.count("order_value")).alias("avg_order_value"),
        F.count(F.lit(1)).alias("order_count"))
    order = [F.desc_nulls_last("avg_order_value"), F.col("customer_id").asc_nulls_last()]
    topn = per.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return topn.select(F.row_number().over(w).alias("rank"), "customer_id", "avg_order_value", "order_count")


def customers_over_n_orders(purchases: DataFrame, customers: DataFrame, n: int = 5, op: str = ">",
                            top: int = 50) -> DataFrame:
    cnt = purchases.groupBy("customer_id").agg(F.count_distinct("purchase_id").alias("order_count"))
    cond = {">": F.col("order_count") > n, ">=": F.col("order_count") >= n, "<": F.col("order_count") < n}[op]
    topn = cnt.where(cond).orderBy(F.desc("order_count"), F.col("customer_id").asc_nulls_last()).limit(top)
    j = _with_details(topn, customers, "customer_id", ["customer_name", "email"])
    w = Window.orderBy(F.desc("order_count"), F.col("customer_id").asc_nulls_last())
    return j.select(F.row_number().over(w).alias("rank"), "customer_id", "customer_name", "order_count", "email")


MEASURE_HINTS = ("sales", "revenue", "amount", "total", "value", "price")
DATE_HINTS = ("date", "time", "created", "updated", "timestamp")
PICK_HINTS = {
    "customer": ("customer_id", "client_id", "account_id", "customer", "client"),
    "order": ("order_id", "invoice_id", "transaction_id", "sale_id", "order"),
    "product": ("product_id", "stockitemid", "item_id", "sku", "product"),
}


def column_picks(catalog: DataFrame) -> DataFrame:
    """Column each business query would use per table (hint-major, first match)."""
    spark = catalog.sparkSession
    rows = [("measure", i, h, True) for i, h in enumerate(MEASURE_HINTS)]
    rows += [("date", 0, h, False) for h in DATE_HINTS]
    for pick, hs in PICK_HINTS.items():
        rows += [(pick, i, h, False) for i, h in enumerate(hs)]
    hints = spark.createDataFrame(rows, "pick string, hint_order int, hint string, numeric_only boolean")
    c = catalog.select("table", "column", "position", F.lower("column").alias("low"),
                       F.lower("dtype").rlike("int|double|float|decimal").alias("is_num"))
    m = c.join(F.broadcast(hints), F.expr("instr(low, hint) > 0") & (~F.col("numeric_only") | F.col("is_num")))
    best = m.groupBy("table", "pick").agg(F.min_by("column", F.struct("hint_order", "position")).alias("column"))
    fallback = c.where("is_num").groupBy("table").agg(F.min_by("column", "position").alias("fb"))
    picks = spark.createDataFrame([(p,) for p in ("measure", "date", "customer", "order", "product")], "pick string")
    grid = catalog.select("table").distinct().crossJoin(picks)
    j = grid.join(best, ["table", "pick"], "left").join(fallback, "table", "left")
    return j.select("table", "pick", F.when(F.col("pick") == "measure", F.coalesce("column", "fb"))
                    .otherwise(F.col("column")).alias("column"))


DEFAULT_KEYWORDS = ("sale", "order", "invoice", "transaction", "revenue", "amount")


def table_keyword_rank(catalog: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    spark = catalog.sparkSession
    kw = spark.createDataFrame([(k.lower(),) for k in keywords], "kw string")
    tables = catalog.select("table").distinct()
    t_score = tables.crossJoin(kw).where(F.expr("instr(lower(table), kw) > 0")).groupBy("table") \
        .agg((F.count(F.lit(1)) * 5).alias("ts"))
    c_score = catalog.crossJoin(kw).where(F.expr("instr(lower(column), kw) > 0")).groupBy("table") \
        .agg(F.count(F.lit(1)).alias("cs"))
    s = tables.join(t_score, "table", "left").join(c_score, "table", "left") \
        .select("table", (F.coalesce("ts", F.lit(0)) + F.coalesce("cs", F.lit(0))).cast("int").alias("score")) \
        .where(F.col("score") > 0)
    return s.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), "table")))


# -- reference SQL (DuckDB) stating what the queries above return ------------

# Amount text read as a number, NULL when unreadable (thousands separators,
# currency signs and words are unreadable).
AMOUNT_AS_NUMBER_SQL = (
    "CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim(amount) AS DOUBLE) "
    "WHEN regexp_full_match(lower(trim(amount)), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) "
    "WHEN regexp_full_match(lower(trim(amount)), '-(inf|infinity)') THEN CAST('-Infinity' AS DOUBLE) "
    "WHEN regexp_full_match(lower(trim(amount)), '[+]?(inf|infinity)') THEN CAST('Infinity' AS DOUBLE) END"
)

COERCE_NUMERIC_SQL = (
    "SELECT amount AS raw_amount, " + AMOUNT_AS_NUMBER_SQL + " AS amount, ("
    + AMOUNT_AS_NUMBER_SQL + ") IS NOT NULL AS readable, COUNT(*) AS rows FROM purchases GROUP BY amount"
)

FINITE_OR_NULL_SQL = """
SELECT payment_id,
       CASE WHEN isnan(amount) OR isinf(amount) THEN NULL ELSE amount END AS amount,
       (amount IS NOT NULL AND (isnan(amount) OR isinf(amount))) AS replaced
FROM payments
"""

ENTITY_COUNT_SQL = """
SELECT 'stores' AS "table", COUNT(*) AS rows FROM stores UNION ALL
SELECT 'staffs', COUNT(*) FROM staffs UNION ALL
SELECT 'brands', COUNT(*) FROM brands UNION ALL
SELECT 'categories', COUNT(*) FROM categories UNION ALL
SELECT 'products', COUNT(*) FROM products UNION ALL
SELECT 'customers', COUNT(*) FROM customers
"""

DISTINCT_ENTITY_COUNT_SQL = """
SELECT 'staffs' AS "table", 'staff_id' AS id_column, COUNT(DISTINCT staff_id) AS distinct_ids FROM staffs UNION ALL
SELECT 'customers', 'customer_id', COUNT(DISTINCT customer_id) FROM customers UNION ALL
SELECT 'products', 'product_id', COUNT(DISTINCT product_id) FROM products
"""

ENTITY_LOOKUP_SQL = """
SELECT customer_id, customer_name, email, phone, country, created_at
FROM customers WHERE TRY_CAST(customer_id AS DOUBLE) = 100001
"""

SALES_SUMMARY_SQL = (
    "SELECT l.line_total, l.line_total / l.lines AS line_average, l.lines, "
    "p.amount_total, p.amount_total / p.purchases AS amount_average, p.purchases FROM "
    "(SELECT SUM(COALESCE(list_price, 0) * COALESCE(quantity, 0)) AS line_total, COUNT(*) AS lines "
    "FROM purchase_lines) l, (SELECT SUM(COALESCE(" + AMOUNT_AS_NUMBER_SQL + ", 0)) AS amount_total, "
    "COUNT(*) AS purchases FROM purchases) p"
)

SALES_LAST_MONTH_SQL = (
    "SELECT TIMESTAMP '2025-11-01 00:00:00' AS month_start, TIMESTAMP '2025-12-01 00:00:00' AS month_end, "
    "COUNT(*) AS purchases, COALESCE(SUM(COALESCE(" + AMOUNT_AS_NUMBER_SQL + ", 0)), 0) AS total "
    "FROM purchases WHERE created_at >= TIMESTAMP '2025-11-01' AND created_at < TIMESTAMP '2025-12-01'"
)

REVENUE_BY_MONTH_SQL = (
    "SELECT month, COUNT(*) AS purchases, SUM(amt) AS revenue, "
    "CAST(ROW_NUMBER() OVER (ORDER BY round(SUM(amt), 6) DESC, month) AS INTEGER) AS rank FROM "
    "(SELECT date_trunc('month', created_at) AS month, COALESCE(" + AMOUNT_AS_NUMBER_SQL + ", 0) AS amt "
    "FROM purchases WHERE created_at IS NOT NULL) GROUP BY month"
)

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH r AS (
  SELECT product_id, SUM(COALESCE(list_price, 0) * COALESCE(quantity, 0)) AS revenue
  FROM purchase_lines GROUP BY product_id
), t AS (SELECT * FROM r ORDER BY round(revenue, 6) DESC, product_id LIMIT 5)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY round(t.revenue, 6) DESC, t.product_id) AS INTEGER) AS rank, t.product_id,
       COALESCE(p.product_name, CAST(t.product_id AS VARCHAR)) AS label, t.revenue
FROM t LEFT JOIN (SELECT product_id, MIN(product_name) AS product_name FROM products GROUP BY product_id) p
  ON p.product_id = t.product_id
"""

TOP_PRODUCTS_NET_REVENUE_SQL = """
WITH r AS (
  SELECT product_id, SUM(quantity * list_price * (1 - COALESCE(discount, 0))) AS revenue
  FROM purchase_lines GROUP BY product_id
), t AS (SELECT * FROM r ORDER BY round(revenue, 6) DESC NULLS LAST, product_id LIMIT 5)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY round(t.revenue, 6) DESC NULLS LAST, t.product_id) AS INTEGER) AS rank, t.product_id,
       p.product_name, t.revenue
FROM t LEFT JOIN (SELECT product_id, MIN(product_name) AS product_name FROM products GROUP BY product_id) p
  ON p.product_id = t.product_id
"""

AOV_PER_CUSTOMER_SQL = (
    "WITH o AS (SELECT customer_id, purchase_id, SUM(COALESCE(" + AMOUNT_AS_NUMBER_SQL + ", 0)) AS order_value "
    "FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id, purchase_id), "
    "c AS (SELECT customer_id, COUNT(*) AS orders, AVG(order_value) AS avg_order_value FROM o GROUP BY customer_id) "
    "SELECT customer_id, orders, avg_order_value, "
    "CAST(ROW_NUMBER() OVER (ORDER BY round(avg_order_value, 6) DESC, customer_id) AS INTEGER) AS rank, "
    "(SELECT AVG(order_value) FROM o) AS overall_aov, (SELECT COUNT(*) FROM c) AS customers FROM c"
)

AOV_PER_CUSTOMER_ITEMS_SQL = """
WITH j AS (
  SELECT p.customer_id, p.purchase_id, l.quantity * l.list_price * (1 - COALESCE(l.discount, 0)) AS net
  FROM purchases p JOIN purchase_lines l ON p.purchase_id = l.purchase_id
), o AS (SELECT customer_id, purchase_id, SUM(net) AS order_value FROM j GROUP BY customer_id, purchase_id),
c AS (SELECT customer_id, AVG(order_value) AS avg_order_value, COUNT(*) AS order_count FROM o GROUP BY customer_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY round(avg_order_value, 6) DESC NULLS LAST, customer_id NULLS LAST) AS INTEGER)
       AS rank, customer_id, avg_order_value, order_count
FROM c ORDER BY round(avg_order_value, 6) DESC NULLS LAST, customer_id NULLS LAST LIMIT 50
"""

CUSTOMERS_OVER_N_ORDERS_SQL = """
WITH c AS (SELECT customer_id, COUNT(DISTINCT purchase_id) AS order_count FROM purchases GROUP BY customer_id),
t AS (SELECT * FROM c WHERE order_count > 5 ORDER BY order_count DESC, customer_id NULLS LAST LIMIT 50)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY t.order_count DESC, t.customer_id NULLS LAST) AS INTEGER) AS rank,
       t.customer_id, cu.customer_name, t.order_count, cu.email
FROM t LEFT JOIN customers cu ON cu.customer_id = t.customer_id
"""



def payment_coverage(purchases: DataFrame, payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """How well payments cover purchases, per sales channel.

    Purchases count once per purchase id (exact copies collapse); a payment
    counts as paid when its status, trimmed and lower-cased, is ``paid`` and
    its amount is finite. Per channel: purchases, purchases with a paid
    payment, purchases without any payment row, purchases whose paid total
    differs from the readable purchase amount by more than ``tolerance``, and
    payment rows. Payments whose purchase id is null or matches no purchase form one
    extra row with channel NULL. Both sides are reduced to one row per
    purchase id before the join, so a hot purchase or channel never reaches
    the join as more than one row.
    """
    p = purchases.groupBy("purchase_id").agg(
        F.min("channel").alias("channel"), F.max(parse_number(F.col("amount"))).alias("amount")) \
        .withColumn("in_purchases", F.lit(True))
    a = F.col("amount")
    paid = (F.lower(utrim(F.col("payment_status"))) == "paid") & a.isNotNull() & ~F.isnan(a) & (F.abs(a) != float("inf"))
    pay = payments.groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("payment_rows"), F.sum(F.when(paid, a)).alias("paid_total"),
        F.count_if(paid).alias("paid_rows"))
    j = p.join(pay, "purchase_id", "full")
    has_p = F.col("in_purchases").isNotNull()
    amt = F.col("amount")
    mismatch = has_p & (F.coalesce("paid_rows", F.lit(0)) > 0) & amt.isNotNull() & ~F.isnan(amt) \
        & (F.abs(F.col("paid_total") - amt) > tolerance)
    g = j.groupBy(F.when(has_p, F.col("channel")).alias("channel"), has_p.alias("known")).agg(
        F.count_if(has_p).alias("purchases"),
        F.count_if(has_p & (F.coalesce("paid_rows", F.lit(0)) > 0)).alias("paid_purchases"),
        F.count_if(has_p & F.col("payment_rows").isNull()).alias("unpaid_purchases"),
        F.count_if(mismatch).alias("amount_mismatches"),
        F.coalesce(F.sum("payment_rows"), F.lit(0)).cast("bigint").alias("payment_rows"))
    return g.select("channel", "purchases", "paid_purchases", "unpaid_purchases", "amount_mismatches", "payment_rows",
                    (~F.col("known")).alias("orphan_payments_row"))


# Reference SQL (DuckDB) for payment coverage per channel.
PAYMENT_COVERAGE_SQL = (
    "WITH p AS (SELECT purchase_id, MIN(channel) AS channel, MAX(" + AMOUNT_AS_NUMBER_SQL + ") AS amount "
    "FROM purchases GROUP BY purchase_id), "
    "pay AS (SELECT purchase_id, COUNT(*) AS payment_rows, "
    "SUM(CASE WHEN lower(trim(payment_status)) = 'paid' AND amount IS NOT NULL AND NOT isnan(amount) "
    "AND NOT isinf(amount) THEN amount END) AS paid_total, "
    "COUNT(*) FILTER (WHERE lower(trim(payment_status)) = 'paid' AND amount IS NOT NULL AND NOT isnan(amount) "
    "AND NOT isinf(amount)) AS paid_rows FROM payments GROUP BY purchase_id), "
    "j AS (SELECT p.purchase_id IS NOT NULL AS has_p, p.channel, p.amount, pay.payment_rows, pay.paid_total, "
    "pay.paid_rows FROM p FULL OUTER JOIN pay ON p.purchase_id = pay.purchase_id) "
    "SELECT CASE WHEN has_p THEN channel END AS channel, COUNT(*) FILTER (WHERE has_p) AS purchases, "
    "COUNT(*) FILTER (WHERE has_p AND COALESCE(paid_rows, 0) > 0) AS paid_purchases, "
    "COUNT(*) FILTER (WHERE has_p AND payment_rows IS NULL) AS unpaid_purchases, "
    "COUNT(*) FILTER (WHERE has_p AND COALESCE(paid_rows, 0) > 0 AND amount IS NOT NULL AND NOT isnan(amount) "
    "AND abs(paid_total - amount) > 0.01) AS amount_mismatches, "
    "CAST(COALESCE(SUM(payment_rows), 0) AS BIGINT) AS payment_rows, NOT has_p AS orphan_payments_row "
    "FROM j GROUP BY CASE WHEN has_p THEN channel END, has_p"
)
