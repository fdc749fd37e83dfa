"""SQL fragments for DuckDB that restate the library's rules.

The test suite checks each job against SQL built from these pieces, run by
DuckDB over the same source tables (registered as views under their names).
They are the same rules written a second, independent way: missing tokens
and NaN as NULL, the strict timestamp layout, exact cent sums, and the
current-record and dedup choices.
"""

from __future__ import annotations

from strata.functions.missing import MISSING_TOKENS
from strata.schemas import SOURCE_SCHEMAS

TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
TIMESTAMP_LAYOUT = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?"


def missing(c: str) -> str:
    """NULL or a missing token."""
    return f"({c} IS NULL OR {c} IN ({TOKENS}))"


def blank_or_missing(c: str) -> str:
    return f"({missing(c)} OR trim({c}) = '')"


def nan_null(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def parse_ts(c: str) -> str:
    """The strict timestamp rule: trimmed YYYY-MM-DD[( |T)HH:MM:SS[.ffffff]], else NULL."""
    t = f"trim({c})"
    return (f"(CASE WHEN regexp_full_match({t}, '{TIMESTAMP_LAYOUT}') "
            f"AND (length({t}) = 10 OR TRY_CAST(substr({t}, 18, 2) AS INTEGER) < 60) "
            f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END)")


def cents(c: str) -> str:
    return f"CAST(ROUND({nan_null(c)} * 100) AS BIGINT)"


def money_sum(c: str) -> str:
    return f"(CAST(SUM({cents(c)}) AS DOUBLE) / 100)"


def money_avg(c: str) -> str:
    return f"(CAST(SUM({cents(c)}) AS DOUBLE) / COUNT({cents(c)}) / 100)"


def state_code(c: str) -> str:
    return f"NULLIF(upper(trim({c})), '')"


def category_key(c: str) -> str:
    return f"(CASE WHEN {missing(c)} OR lower(trim({c})) = '' THEN NULL ELSE lower(trim({c})) END)"


def normal_form(c: str) -> str:
    return f"NULLIF(trim(regexp_replace(lower(strip_accents({c})), '\\s+', ' ', 'g')), '')"


def bronze_select(table: str) -> str:
    cols = []
    for name, dtype in SOURCE_SCHEMAS[table]:
        if dtype == "string":
            cols.append(f"CASE WHEN {name} IN ({TOKENS}) THEN NULL ELSE {name} END AS {name}")
        elif dtype == "double":
            cols.append(f"{nan_null(name)} AS {name}")
        else:
            cols.append(name)
    return f"SELECT {', '.join(cols)} FROM {table}"


def bronze_ctes(*tables: str) -> str:
    """CTEs ``b_<table>``: the table as bronze holds it."""
    return ",\n".join(f"b_{t} AS ({bronze_select(t)})" for t in tables)


ORDER_COLS = [name for name, _ in SOURCE_SCHEMAS["shop_orders"]]

LATEST_ORDERS = f"""latest AS (
  SELECT {', '.join(ORDER_COLS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      {parse_ts('order_delivered_customer_date')} DESC NULLS LAST,
      {parse_ts('order_delivered_carrier_date')} DESC NULLS LAST,
      {parse_ts('order_approved_at')} DESC NULLS LAST,
      {', '.join(f'{c} DESC NULLS LAST' for c in ORDER_COLS)}) AS _rn
    FROM shop_orders) WHERE _rn = 1)"""

CUSTOMERS_DEDUP = """cust AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _n DESC,
          customer_city ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
          customer_unique_id ASC NULLS LAST, customer_state ASC NULLS LAST) AS _rn
        FROM (SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
                     customer_state, count(*) AS _n
              FROM customers GROUP BY ALL)) WHERE _rn = 1)"""

PRODUCT_COLS = [name for name, _ in SOURCE_SCHEMAS["products"]]

PRODUCTS_DEDUP = f"""prod AS (
  SELECT {', '.join(PRODUCT_COLS)}
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
          {blank_or_missing('product_category_name')} ASC, _n DESC,
          {', '.join(f'{c} ASC NULLS LAST' for c in PRODUCT_COLS[1:])}) AS _rn
        FROM (SELECT {', '.join(PRODUCT_COLS)}, count(*) AS _n FROM products GROUP BY ALL))
  WHERE _rn = 1)"""

DISTINCT_ITEMS = "d_items AS (SELECT DISTINCT * FROM order_items)"
DISTINCT_PAYMENTS = "d_payments AS (SELECT DISTINCT * FROM order_payments)"
DISTINCT_REVIEWS = "d_reviews AS (SELECT DISTINCT * FROM order_reviews)"

PAYMENT_TOTALS = f"""pay_totals AS (
  SELECT order_id, {money_sum('payment_value')} AS payment_value
  FROM b_order_payments GROUP BY order_id)"""

FACT_FROM = f"""fact AS (
  SELECT o.order_id, o.customer_id, i.product_id, i.price, p.product_category_name,
         c.customer_city, c.customer_state, t.payment_value,
         {parse_ts('o.order_purchase_timestamp')} AS order_date
  FROM __ORDERS__ o JOIN b_customers c ON o.customer_id = c.customer_id
  JOIN b_order_items i ON o.order_id = i.order_id
  JOIN b_products p ON i.product_id = p.product_id
  JOIN pay_totals t ON o.order_id = t.order_id)"""

# fact_orders over the bronze order tables, as CTEs ending in ``fact``.
FACT_ORDERS_CTES = ("WITH " + bronze_ctes("shop_orders", "order_items", "order_payments",
                                          "customers", "products")
                    + ",\n" + PAYMENT_TOTALS + ",\n"
                    + FACT_FROM.replace("__ORDERS__", "b_shop_orders"))
