"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a query over the raw feed tables, registered under their
names (``customer_pulls``, ``sale_records``, ...), whose result the
correspondingly named job must reproduce. They are independent restatements
used by the tests, not code the jobs run; the fingerprint is spelled out
here with DuckDB's own string functions.
"""

from __future__ import annotations

# JSON string literal of one character ``c``: ASCII-only output, the short
# control escapes, \uXXXX otherwise (a surrogate pair above U+FFFF).
_ESCAPE_CHAR = r"""CASE
  WHEN c = '\' THEN '\\'
  WHEN c = '"' THEN '\"'
  WHEN unicode(c) BETWEEN 32 AND 126 THEN c
  WHEN unicode(c) = 8 THEN '\b'
  WHEN unicode(c) = 9 THEN '\t'
  WHEN unicode(c) = 10 THEN '\n'
  WHEN unicode(c) = 12 THEN '\f'
  WHEN unicode(c) = 13 THEN '\r'
  WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
  ELSE printf('\u%04x\u%04x', 55296 + ((unicode(c) - 65536) >> 10),
              56320 + ((unicode(c) - 65536) & 1023))
END"""


def _json_text(expr: str) -> str:
    return (f"""CASE WHEN {expr} = '' THEN '""' ELSE """
            f"""('"' || array_to_string(list_transform(string_split({expr}, ''), """
            f"""lambda c: {_ESCAPE_CHAR}), '') || '"') END""")


def json_field(name: str, kind: str) -> str:
    col = f'"{name}"'
    text = _json_text(col) if kind == "text" else f"CAST({col} AS VARCHAR)"
    return f"""'"{name}": ' || coalesce({text}, 'null')"""


def _hash(fields: dict[str, str]) -> str:
    parts = ", ".join(json_field(n, fields[n]) for n in sorted(fields))
    return f"md5('{{' || concat_ws(', ', {parts}) || '}}')"


CUSTOMER = {"customer_id": "int", "customer": "text", "Email": "text", "gender": "text",
            "birth_date": "text", "region": "text", "neighborhood": "text"}
PRODUCT = {"product_id": "int", "product": "text", "sk_u": "text", "category": "text",
           "sub_category": "text", "brand": "text", "model_year": "int"}
STOCK = {"_id": "text", "sku": "text", "warehouse_location": "text", "current_stock": "int",
         "unit_cost_price": "float", "last_update_timestamp": "text"}
SALE = {"sale_id": "int", "customer_id": "int", "product_id": "int", "quantity": "int",
        "price": "float", "sale_date": "text"}


def _capitalize(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE upper(left({col}, 1)) || lower(substr({col}, 2)) END"


BIRTH_DATE = ("CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
          "THEN try_strptime(birth_date, '%Y-%m-%d') END")

BRONZE_CUSTOMERS = f"""
SELECT customer_id, customer, Email AS email, gender, birth_date, region, neighborhood,
       {_hash(CUSTOMER)} AS hash_key, _load_id
FROM (SELECT customer_id, customer, Email, gender, birth_date, region, neighborhood,
             max(pull_id) AS _load_id
      FROM customer_pulls GROUP BY ALL) r"""

BRONZE_PRODUCTS = f"""
SELECT product_id, product, sk_u, category, sub_category, brand, model_year,
       {_hash(PRODUCT)} AS hash_key, _load_id
FROM (SELECT product_id, product, sk_u, category, sub_category, brand, model_year,
             max(pull_id) AS _load_id
      FROM product_pulls GROUP BY ALL) r"""

BRONZE_STOCK = f"""
SELECT _id, sku, warehouse_location, current_stock, unit_cost_price, last_update_timestamp,
       {_hash(STOCK)} AS hash_key, _load_id
FROM (SELECT _id, sku, warehouse_location, current_stock, unit_cost_price,
             last_update_timestamp, max(scan_id) AS _load_id
      FROM stock_docs GROUP BY ALL) r"""

BRONZE_SALES = f"""
SELECT sale_id, customer_id, product_id, quantity, price, sale_date, {_hash(SALE)} AS hash_key
FROM (SELECT DISTINCT sale_id, customer_id, product_id, quantity, price, sale_date
      FROM sale_records) r"""

CONTENT_HASH = f"""
SELECT pull_id, customer_id, {_hash(CUSTOMER)} AS hash_key FROM customer_pulls"""

SILVER_CUSTOMERS = f"""
SELECT customer_id, customer, email, gender, {BIRTH_DATE} AS birth_date,
       {_capitalize('region')} AS region, neighborhood, hash_key, _load_id
FROM ({BRONZE_CUSTOMERS}) b"""

SILVER_PRODUCTS = f"""
SELECT product_id, product, sk_u AS sku, {_capitalize('category')} AS category, sub_category,
       brand, model_year, hash_key, _load_id
FROM ({BRONZE_PRODUCTS}) b"""

SILVER_SALES = BRONZE_SALES

SILVER_STOCK = f"""
SELECT sku, warehouse_location, current_stock, unit_cost_price,
       TRY_CAST(last_update_timestamp AS TIMESTAMPTZ) AS last_update_timestamp,
       hash_key, _load_id
FROM ({BRONZE_STOCK}) b"""

CURRENT_CUSTOMERS = f"""
SELECT * FROM ({SILVER_CUSTOMERS}) s WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _load_id DESC, hash_key DESC) = 1"""

CURRENT_PRODUCTS = f"""
SELECT * FROM ({SILVER_PRODUCTS}) s WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _load_id DESC, hash_key DESC) = 1"""

CURRENT_STOCK_PER_WAREHOUSE = f"""
SELECT sku, warehouse_location, current_stock, unit_cost_price, last_update_timestamp, _load_id
FROM ({SILVER_STOCK}) s WHERE sku IS NOT NULL AND warehouse_location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku, warehouse_location
                           ORDER BY _load_id DESC, hash_key DESC) = 1"""

CAPITALIZE_REGIONS = f"""
SELECT region, {_capitalize('region')} AS cleaned, count(*) AS rows
FROM customer_pulls WHERE region IS NOT NULL GROUP BY region"""

PARSE_BIRTH_DATES = f"""
SELECT birth_date, CAST({BIRTH_DATE} AS DATE) AS parsed, count(*) AS rows
FROM customer_pulls GROUP BY birth_date"""

GOLD_SALES = f"""
SELECT s.sale_id, s.customer_id, c.customer, c.gender, c.region, p.sku, s.product_id,
       p.product, p.category, p.sub_category, p.brand, p.model_year, s.quantity, s.price,
       s.quantity * s.price AS amount, s.sale_date, s.hash_key
FROM ({SILVER_SALES}) s
JOIN ({CURRENT_CUSTOMERS}) c ON c.customer_id = s.customer_id
JOIN ({CURRENT_PRODUCTS}) p ON p.product_id = s.product_id"""

GOLD_STOCK_TOTALS = f"""
WITH sold AS (
  SELECT p.sku, sum(s.quantity) AS amount
  FROM ({SILVER_SALES}) s JOIN ({CURRENT_PRODUCTS}) p ON p.product_id = s.product_id
  WHERE p.sku IS NOT NULL GROUP BY p.sku),
on_hand AS (
  SELECT sku, sum(current_stock) AS current_stock
  FROM ({CURRENT_STOCK_PER_WAREHOUSE}) w GROUP BY sku)
SELECT sold.sku, CAST(amount AS BIGINT) AS amount, CAST(current_stock AS BIGINT) AS current_stock,
       CAST(current_stock - amount AS BIGINT) AS available
FROM sold JOIN on_hand ON on_hand.sku = sold.sku"""

GOLD_STOCK_AS_WRITTEN = f"""
WITH cand AS (
  SELECT p.sku, s.product_id, p.product, p.category, p.brand, p.model_year,
         s.quantity AS amount, s.sale_id, s.hash_key
  FROM ({SILVER_SALES}) s JOIN ({CURRENT_PRODUCTS}) p ON p.product_id = s.product_id
  QUALIFY row_number() OVER (PARTITION BY p.sku ORDER BY s.sale_id DESC NULLS LAST,
                             s.hash_key DESC) = 1),
st AS (
  SELECT sku, current_stock FROM ({SILVER_STOCK}) x WHERE sku IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY _load_id DESC, hash_key DESC) = 1)
SELECT cand.sku, product_id, product, category, brand, model_year,
       CAST(amount AS BIGINT) AS amount, st.current_stock,
       CAST(st.current_stock - amount AS BIGINT) AS avaliable
FROM cand JOIN st ON st.sku = cand.sku"""

GOLD_UNSOLD_PRODUCTS = f"""
SELECT sku, product_id, product, category, brand, model_year, hash_key, _load_id
FROM ({SILVER_PRODUCTS}) p
WHERE p.product_id IS NULL OR p.product_id NOT IN (
  SELECT product_id FROM sale_records WHERE product_id IS NOT NULL)"""

OVERSOLD_SKUS = f"""
WITH t AS ({GOLD_STOCK_TOTALS}),
names AS (
  SELECT sku, product, category FROM ({CURRENT_PRODUCTS}) p WHERE sku IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY product_id) = 1)
SELECT t.sku, names.product, names.category, amount, current_stock, -available AS shortfall,
       CAST(row_number() OVER (ORDER BY -available DESC, t.sku) AS INTEGER) AS rank
FROM t LEFT JOIN names ON names.sku = t.sku WHERE available < 0"""

ORPHAN_SALES = f"""
SELECT hash_key, sale_id, customer_id, product_id,
  CASE WHEN customer_id IS NULL THEN 'null_customer'
       WHEN customer_id NOT IN (SELECT customer_id FROM customer_pulls
                                WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
       WHEN product_id IS NULL THEN 'null_product'
       WHEN product_id NOT IN (SELECT product_id FROM product_pulls
                               WHERE product_id IS NOT NULL) THEN 'unknown_product' END
  AS reason
FROM ({SILVER_SALES}) s
WHERE customer_id IS NULL OR product_id IS NULL
   OR customer_id NOT IN (SELECT customer_id FROM customer_pulls WHERE customer_id IS NOT NULL)
   OR product_id NOT IN (SELECT product_id FROM product_pulls WHERE product_id IS NOT NULL)"""

DUPLICATE_SALE_IDS = """
WITH d AS (SELECT DISTINCT sale_id, customer_id, product_id, quantity, price, sale_date
           FROM sale_records),
r AS (SELECT sale_id, count(*) AS records FROM d GROUP BY sale_id HAVING count(*) >= 2)
SELECT r.sale_id, r.records, (SELECT count(*) FROM sale_records x WHERE x.sale_id = r.sale_id)
       AS rows
FROM r"""

SALES_BY_CATEGORY_MONTH = f"""
SELECT left(sale_date, 7) AS month, category, count(*) AS sales,
       CAST(sum(quantity) AS BIGINT) AS units, sum(amount) AS revenue
FROM ({GOLD_SALES}) g WHERE sale_date IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2"""

REVENUE_BY_REGION = f"""
SELECT region, count(DISTINCT customer_id) AS customers, count(*) AS sales,
       sum(amount) AS revenue
FROM ({GOLD_SALES}) g GROUP BY region"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product, revenue FROM (
  SELECT category, product_id, max(product) AS product, sum(amount) AS revenue,
         row_number() OVER (PARTITION BY category
                            ORDER BY sum(amount) DESC NULLS LAST, product_id) AS rank
  FROM ({GOLD_SALES}) g WHERE category IS NOT NULL GROUP BY category, product_id) x
WHERE rank <= 10"""

CUSTOMER_LIFETIME_TOTALS = f"""
SELECT customer_id, max(customer) AS customer, max(region) AS region, count(*) AS sales,
       CAST(sum(quantity) AS BIGINT) AS units, sum(amount) AS revenue,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM ({GOLD_SALES}) g GROUP BY customer_id"""

REVENUE_BY_BRAND_YEAR = f"""
SELECT left(sale_date, 4) AS year, brand, model_year, count(*) AS sales, sum(amount) AS revenue
FROM ({GOLD_SALES}) g WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3"""

STOCK_VALUE_BY_WAREHOUSE = f"""
SELECT warehouse_location, count(*) AS skus, CAST(sum(current_stock) AS BIGINT) AS units,
       sum(current_stock * unit_cost_price) AS value, max(last_update_timestamp) AS last_update
FROM ({CURRENT_STOCK_PER_WAREHOUSE}) w GROUP BY warehouse_location"""

PRICE_HISTORY_PER_PRODUCT = """
WITH d AS (SELECT DISTINCT sale_id, customer_id, product_id, quantity, price, sale_date
           FROM sale_records WHERE product_id IS NOT NULL AND price IS NOT NULL),
h AS (SELECT product_id, price, count(*) AS sales, min(sale_date) AS first_date,
             max(sale_date) AS last_date FROM d GROUP BY product_id, price),
l AS (SELECT product_id, min(price) AS list_price FROM price_list GROUP BY product_id)
SELECT h.*, l.list_price FROM h LEFT JOIN l ON l.product_id = h.product_id"""

SALES_BY_WEEKDAY_HOUR = """
WITH d AS (SELECT DISTINCT sale_id, customer_id, product_id, quantity, price, sale_date
           FROM sale_records WHERE sale_date IS NOT NULL)
SELECT CAST(isodow(CAST(left(sale_date, 10) AS DATE)) AS INTEGER) AS weekday,
       CAST(substr(sale_date, 12, 2) AS INTEGER) AS hour, count(*) AS sales,
       CAST(sum(quantity) AS BIGINT) AS units
FROM d GROUP BY 1, 2"""

REPEAT_PURCHASE_COHORTS = f"""
WITH a AS (SELECT DISTINCT customer_id, left(sale_date, 7) AS month
           FROM ({GOLD_SALES}) g WHERE sale_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort)
SELECT c.cohort, a.month,
       CAST(date_diff('month', CAST(c.cohort || '-01' AS DATE), CAST(a.month || '-01' AS DATE))
            AS INTEGER) AS offset,
       s.size, count(*) AS active
FROM a JOIN c USING (customer_id) JOIN s USING (cohort)
GROUP BY c.cohort, a.month, s.size"""

FIRST_MATCH_CUSTOMER = """
SELECT customer_name, min(customer_id) AS customer_id, count(DISTINCT customer_id) AS candidates
FROM customer_list WHERE customer_name IS NOT NULL GROUP BY customer_name"""

_PRODUCT_FIRST = """
SELECT product_name, product_id, price FROM price_list WHERE product_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_name
                           ORDER BY product_id, price ASC NULLS LAST) = 1"""

FIRST_MATCH_PRODUCT_PRICE = f"""
SELECT f.product_name, f.product_id, f.price, n.prices
FROM ({_PRODUCT_FIRST}) f JOIN (
  SELECT product_name, count(DISTINCT price) AS prices FROM price_list
  WHERE product_name IS NOT NULL GROUP BY product_name) n USING (product_name)"""

DISTINCT_PRICE_LIST = """
SELECT DISTINCT product_id, product_name, price FROM price_list"""

NEXT_SALE_ID = """
SELECT max(sale_id) AS max_sale_id, coalesce(max(sale_id), 0) + 1 AS next_sale_id
FROM sale_records"""

ASSIGN_SEQUENTIAL_IDS = """
SELECT request_id,
       (SELECT coalesce(max(sale_id), 0) FROM sale_records)
         + row_number() OVER (ORDER BY request_id) AS sale_id
FROM sale_requests
WHERE quantity >= 1 AND customer_name IS NOT NULL AND product_name IS NOT NULL"""

_BERLIN = "strftime(timezone('Europe/Berlin', requested_at), '%Y-%m-%d %H:%M:%S')"

LOCAL_SALE_TIME = f"""
SELECT request_id, {_BERLIN} AS local_time,
       CAST(date_diff('minute', CAST(timezone('UTC', requested_at) AS TIMESTAMP),
                      CAST(timezone('Europe/Berlin', requested_at) AS TIMESTAMP)) AS INTEGER)
         AS offset_minutes
FROM sale_requests"""

QUOTE_SALES = f"""
SELECT r.request_id, f.product_id, f.price AS unit_price, f.price * r.quantity AS total,
       printf('%.2f', f.price) AS unit_price_text, printf('%.2f', f.price * r.quantity)
         AS total_text,
       {_BERLIN} AS local_time
FROM sale_requests r JOIN ({_PRODUCT_FIRST}) f ON f.product_name = r.product_name"""

REGISTER_SALES = f"""
WITH c AS (SELECT customer_name, min(customer_id) AS customer_id FROM customer_list
           WHERE customer_name IS NOT NULL GROUP BY customer_name),
x AS (
  SELECT r.request_id, r.quantity, r.requested_at, c.customer_id, f.product_id, f.price,
    CASE WHEN r.quantity IS NULL OR r.quantity < 1 THEN 'invalid_quantity'
         WHEN r.customer_name IS NULL OR r.product_name IS NULL THEN 'missing_selection'
         WHEN c.customer_id IS NULL THEN 'customer_not_found'
         WHEN f.product_id IS NULL THEN 'product_not_found'
         ELSE 'accepted' END AS status
  FROM sale_requests r
  LEFT JOIN c ON c.customer_name = r.customer_name
  LEFT JOIN ({_PRODUCT_FIRST}) f ON f.product_name = r.product_name),
n AS (SELECT request_id, (SELECT coalesce(max(sale_id), 0) FROM sale_records)
             + row_number() OVER (ORDER BY request_id) AS sale_id
      FROM x WHERE status = 'accepted')
SELECT x.request_id, status, n.sale_id,
       CASE WHEN status = 'accepted' THEN customer_id END AS customer_id,
       CASE WHEN status = 'accepted' THEN product_id END AS product_id,
       quantity,
       CASE WHEN status = 'accepted' THEN price END AS price,
       CASE WHEN status = 'accepted' THEN {_BERLIN.replace('requested_at', 'x.requested_at')}
       END AS sale_date
FROM x LEFT JOIN n ON n.request_id = x.request_id"""

REQUEST_REJECTION_RATES = f"""
WITH g AS ({REGISTER_SALES}),
d AS (SELECT g.status, CAST(timezone('Europe/Berlin', r.requested_at) AS DATE) AS day
      FROM g JOIN sale_requests r ON r.request_id = g.request_id
      WHERE r.requested_at IS NOT NULL)
SELECT day, status, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM d GROUP BY day, status"""

LATE_SALES_BACKFILL = """
WITH o AS (SELECT row_number() OVER () AS row_number, sale_id, sale_date FROM sale_records),
m AS (SELECT *, max(sale_date) OVER (ORDER BY row_number ROWS BETWEEN UNBOUNDED PRECEDING
                                     AND 1 PRECEDING) AS prior FROM o)
SELECT row_number, sale_id, sale_date,
       CAST(floor(date_diff('second', CAST(sale_date AS TIMESTAMP), CAST(prior AS TIMESTAMP))
                  / 3600) AS BIGINT) AS lag_hours
FROM m WHERE sale_date IS NOT NULL AND sale_date < prior"""

PRODUCT_PAIRS_SAME_DAY = f"""
WITH b AS (SELECT DISTINCT customer_id, left(sale_date, 10) AS day, product_id
           FROM ({GOLD_SALES}) g WHERE sale_date IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.day = y.day
                 AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE e AS (
  SELECT DISTINCT customer_id, lower(trim(Email)) AS email FROM customer_pulls
  WHERE customer_id IS NOT NULL AND Email IS NOT NULL),
links AS (
  SELECT DISTINCT a.customer_id AS u, b.customer_id AS v FROM e a JOIN e b USING (email)),
reach(u, v) AS (
  SELECT u, v FROM links
  UNION
  SELECT reach.u, links.v FROM reach JOIN links ON links.u = reach.v),
g AS (SELECT u AS customer_id, min(v) AS group_id FROM reach GROUP BY u)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS size FROM g"""

SKU_STOCK_RUNOUT = f"""
WITH t AS ({GOLD_STOCK_TOTALS}),
recent AS (
  SELECT p.sku, sum(s.quantity) AS units
  FROM ({SILVER_SALES}) s JOIN ({CURRENT_PRODUCTS}) p ON p.product_id = s.product_id
  WHERE left(s.sale_date, 10) BETWEEN '2025-10-03' AND '2025-12-31'
  GROUP BY p.sku)
SELECT t.sku, t.current_stock, coalesce(recent.units, 0) / 90.0 AS rate,
  CASE WHEN t.current_stock IS NULL OR coalesce(recent.units, 0) <= 0 THEN NULL
       WHEN t.current_stock <= 0 THEN 0.0
       ELSE t.current_stock / (coalesce(recent.units, 0) / 90.0) END AS days_of_cover
FROM t LEFT JOIN recent ON recent.sku = t.sku"""

CREATE_TABLE_IF_ABSENT = """
SELECT sale_id, customer_id, product_id, quantity, price, sale_date FROM sale_records"""

BRONZE_INGEST = f"""
SELECT 'customers' AS "table", count(*) AS rows FROM ({BRONZE_CUSTOMERS}) a
UNION ALL SELECT 'products', count(*) FROM ({BRONZE_PRODUCTS}) b
UNION ALL SELECT 'stock', count(*) FROM ({BRONZE_STOCK}) c
UNION ALL SELECT 'sales', count(*) FROM ({BRONZE_SALES}) d"""

CUSTOMER_HISTORY_VERSIONS = f"""
WITH v AS (
  SELECT customer_id, customer, Email, gender, birth_date, region, neighborhood,
         min(pull_id) AS first_pull, max(pull_id) AS last_pull,
         arg_min(pulled_at, pull_id) AS first_seen
  FROM customer_pulls WHERE customer_id IS NOT NULL GROUP BY ALL),
h AS (SELECT *, {_hash(CUSTOMER)} AS hash_key FROM v)
SELECT h.customer_id, h.hash_key, {_capitalize('h.region')} AS region, h.Email AS email,
       first_pull, last_pull, first_seen, coalesce(h.hash_key = c.hash_key, false) AS is_current,
       count(*) OVER (PARTITION BY h.customer_id) AS versions
FROM h LEFT JOIN ({CURRENT_CUSTOMERS}) c ON c.customer_id = h.customer_id"""

EXPORT_SALES_CSV = """
SELECT CAST(sale_id AS VARCHAR) AS sale_id, CAST(customer_id AS VARCHAR) AS customer_id,
       CAST(product_id AS VARCHAR) AS product_id, CAST(quantity AS VARCHAR) AS quantity,
       CAST(price AS VARCHAR) AS price, sale_date
FROM sale_records"""

MISSING_SOURCE_AS_EMPTY = """
SELECT customer_id, customer_name FROM customer_list WHERE false"""

CUSTOM_TABLE_TRANSFORM = f"""
SELECT category, month, units FROM ({SALES_BY_CATEGORY_MONTH}) m"""

_BLANK = "'^[ \t\n\x0B\f\r]*$'"
_FEED_COLUMNS = {
    "customer_pulls": ["pull_id", "pulled_at", *CUSTOMER],
    "product_pulls": ["pull_id", "pulled_at", *PRODUCT],
    "stock_docs": ["scan_id", *STOCK],
    "sale_records": [*SALE],
}
_TEXT_COLUMNS = {n for d in (CUSTOMER, PRODUCT, STOCK, SALE) for n, k in d.items()
                 if k == "text"}


def _quality(source: str, column: str) -> str:
    col = f'"{column}"'
    blank = (f"count(*) FILTER (WHERE regexp_matches({col}, {_BLANK}))"
             if column in _TEXT_COLUMNS else "0")
    if column == "birth_date":
        bad = f"count(*) FILTER (WHERE {col} IS NOT NULL AND ({BIRTH_DATE}) IS NULL)"
    elif column == "last_update_timestamp":
        bad = f"count(*) FILTER (WHERE {col} IS NOT NULL AND TRY_CAST({col} AS TIMESTAMPTZ) IS NULL)"
    else:
        bad = "0"
    return (f"SELECT '{source}' AS source, '{column}' AS \"column\", count(*) AS rows, "
            f"count(*) - count({col}) AS nulls, CAST({blank} AS BIGINT) AS blanks, "
            f"count(DISTINCT {col}) AS distinct_values, CAST({bad} AS BIGINT) AS bad "
            f"FROM {source}")


FEED_QUALITY_REPORT = "\nUNION ALL\n".join(
    _quality(source, column) for source, columns in _FEED_COLUMNS.items() for column in columns)

STOCK_MOVEMENTS = """
WITH s AS (
  SELECT sku, warehouse_location, scan_id, current_stock FROM stock_docs
  WHERE sku IS NOT NULL AND warehouse_location IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sku, warehouse_location, scan_id
                             ORDER BY _id DESC) = 1)
SELECT sku, warehouse_location, scan_id, current_stock,
       lag(scan_id) OVER w AS previous_scan_id,
       current_stock - lag(current_stock) OVER w AS change
FROM s WINDOW w AS (PARTITION BY sku, warehouse_location ORDER BY scan_id)"""

PRICE_DRIFT = """
WITH d AS (SELECT DISTINCT sale_id, customer_id, product_id, quantity, price, sale_date
           FROM sale_records WHERE product_id IS NOT NULL AND price IS NOT NULL),
l AS (SELECT product_id, min(price) AS list_price FROM price_list GROUP BY product_id)
SELECT d.product_id, any_value(l.list_price) AS list_price, count(*) AS sales,
       avg(d.price) AS mean_price, min(d.price) AS min_price, max(d.price) AS max_price,
       CASE WHEN any_value(l.list_price) > 0
            THEN avg(d.price) / any_value(l.list_price) - 1 END AS drift,
       count(*) FILTER (WHERE d.price > l.list_price) AS above,
       count(*) FILTER (WHERE d.price < l.list_price) AS below
FROM d LEFT JOIN l ON l.product_id = d.product_id GROUP BY d.product_id"""

# Job name -> reference query.
BY_JOB = {
    "price_drift": PRICE_DRIFT,
    "stock_movements": STOCK_MOVEMENTS,
    "customer_history_versions": CUSTOMER_HISTORY_VERSIONS,
    "export_sales_csv": EXPORT_SALES_CSV,
    "missing_source_as_empty": MISSING_SOURCE_AS_EMPTY,
    "custom_table_transform": CUSTOM_TABLE_TRANSFORM,
    "feed_quality_report": FEED_QUALITY_REPORT,
    "bronze_ingest": BRONZE_INGEST,
    "bronze_customers": BRONZE_CUSTOMERS,
    "bronze_products": BRONZE_PRODUCTS,
    "bronze_stock": BRONZE_STOCK,
    "bronze_sales": BRONZE_SALES,
    "content_hash": CONTENT_HASH,
    "silver_customers": SILVER_CUSTOMERS,
    "silver_products": SILVER_PRODUCTS,
    "silver_sales": SILVER_SALES,
    "silver_stock": SILVER_STOCK,
    "capitalize_regions": CAPITALIZE_REGIONS,
    "parse_birth_dates": PARSE_BIRTH_DATES,
    "current_customers": CURRENT_CUSTOMERS,
    "current_products": CURRENT_PRODUCTS,
    "current_stock_per_warehouse": CURRENT_STOCK_PER_WAREHOUSE,
    "gold_sales": GOLD_SALES,
    "gold_stock_as_written": GOLD_STOCK_AS_WRITTEN,
    "gold_stock_totals": GOLD_STOCK_TOTALS,
    "gold_unsold_products": GOLD_UNSOLD_PRODUCTS,
    "oversold_skus": OVERSOLD_SKUS,
    "orphan_sales": ORPHAN_SALES,
    "duplicate_sale_ids": DUPLICATE_SALE_IDS,
    "sales_by_category_month": SALES_BY_CATEGORY_MONTH,
    "revenue_by_region": REVENUE_BY_REGION,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY,
    "customer_lifetime_totals": CUSTOMER_LIFETIME_TOTALS,
    "revenue_by_brand_year": REVENUE_BY_BRAND_YEAR,
    "stock_value_by_warehouse": STOCK_VALUE_BY_WAREHOUSE,
    "price_history_per_product": PRICE_HISTORY_PER_PRODUCT,
    "sales_by_weekday_hour": SALES_BY_WEEKDAY_HOUR,
    "repeat_purchase_cohorts": REPEAT_PURCHASE_COHORTS,
    "first_match_customer": FIRST_MATCH_CUSTOMER,
    "first_match_product_price": FIRST_MATCH_PRODUCT_PRICE,
    "distinct_price_list": DISTINCT_PRICE_LIST,
    "next_sale_id": NEXT_SALE_ID,
    "assign_sequential_ids": ASSIGN_SEQUENTIAL_IDS,
    "local_sale_time": LOCAL_SALE_TIME,
    "quote_sales": QUOTE_SALES,
    "register_sales": REGISTER_SALES,
    "request_rejection_rates": REQUEST_REJECTION_RATES,
    "late_sales_backfill": LATE_SALES_BACKFILL,
    "product_pairs_same_day": PRODUCT_PAIRS_SAME_DAY,
    "customer_identity_groups": CUSTOMER_IDENTITY_GROUPS,
    "sku_stock_runout": SKU_STOCK_RUNOUT,
    "create_table_if_absent": CREATE_TABLE_IF_ABSENT,
}
