"""Reference SQL for DuckDB: what the batch jobs return, stated independently.

Each query reads the source tables registered as views under their names
(``cart_records``, ``user_records``, ``product_records``, ``api_responses``,
``table_commits``) and returns the same rows as the job of the same name in
``cartlake.plans.jobs``. The tests run both and compare them. Queries are
assembled from shared common table expressions so that every rule (load
stamps, ISO time parsing, title case, cent prices, bands, latest snapshots)
is written once.
"""

from __future__ import annotations

# Load stamp in a landed file name.
_STAMP = r"nullif(regexp_extract(source_file, '(\d{8}_\d{6})', 1), '')"

# Accepted ISO-8601 shapes, as in the order-time parser.
_ISO = r"^(\d{4}-\d{2}-\d{2})(T(\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"


def _title(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"string_split({x}, ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') END")


def _parse_time(x: str) -> str:
    def part(i: int) -> str:
        return f"nullif(regexp_extract({x}, '{_ISO}', {i}), '')"
    text = (f"{part(1)} || 'T' || coalesce({part(3)}, '00:00') || coalesce({part(4)}, ':00') "
            f"|| coalesce({part(6)}, 'Z')")
    return (f"CASE WHEN regexp_matches({x}, '{_ISO}') "
            f"THEN (try_cast({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END")


_CTE_LINES = f"""
carts AS (
  SELECT {_STAMP} AS load_id, * FROM cart_records),
positioned AS (
  SELECT load_id, id AS order_id, userId AS customer_id, date AS order_date,
         CAST(unnest(range(len(products))) AS INTEGER) AS line_no,
         unnest(products) AS line
  FROM carts),
bronze_lines AS (
  SELECT load_id, order_id, customer_id, order_date, line_no,
         line.productId AS product_id, line.quantity AS quantity
  FROM positioned),
silver_lines AS (
  SELECT *, {_parse_time('order_date')} AS order_ts
  FROM bronze_lines
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL),
newest_lines AS (
  SELECT *, max(load_id) OVER (PARTITION BY order_id) AS newest FROM silver_lines),
latest_lines AS (
  SELECT DISTINCT ON (order_id, line_no)
         order_id, line_no, load_id, customer_id, order_ts AS order_date,
         CAST(year(order_ts) AS INTEGER) AS order_year,
         CAST(month(order_ts) AS INTEGER) AS order_month,
         CAST(day(order_ts) AS INTEGER) AS order_day,
         product_id, quantity
  FROM newest_lines WHERE load_id = newest
  ORDER BY order_id, line_no)"""

_CTE_PRODUCTS = f"""
silver_products AS (
  SELECT {_STAMP} AS load_id, id AS product_id, title,
         try_cast(try_cast(price AS VARCHAR) AS DECIMAL(10,2)) AS price,
         category AS raw_category, {_title('category')} AS category,
         rating.rate AS rating_rate, struct_extract(rating, 'count') AS rating_count
  FROM product_records WHERE id IS NOT NULL),
banded_products AS (
  SELECT *,
         CASE WHEN price < 20 THEN 'Budget' WHEN price < 100 THEN 'Mid-Range' ELSE 'Premium' END
           AS price_category,
         CASE WHEN isnan(rating_rate) OR rating_rate >= 4.5 THEN 'Excellent'
              WHEN rating_rate >= 3.5 THEN 'Good' WHEN rating_rate >= 2.5 THEN 'Average'
              ELSE 'Poor' END AS rating_category
  FROM silver_products),
catalogue AS (
  SELECT DISTINCT ON (product_id) product_id, load_id, title, price, raw_category, category,
         rating_rate, rating_count, price_category, rating_category
  FROM banded_products ORDER BY product_id, load_id DESC)"""

_CTE_CUSTOMERS = f"""
silver_customers AS (
  SELECT {_STAMP} AS load_id, id AS customer_id, username, email, phone,
         name.firstname AS first_name, name.lastname AS last_name,
         {_title('address.city')} AS city, {_title('address.street')} AS street,
         address.number AS street_number, address.zipcode AS zipcode,
         {_title('name.firstname')} || ' ' || {_title('name.lastname')} AS full_name,
         contains(email, '@') AS is_valid_email
  FROM user_records WHERE id IS NOT NULL),
current_customers AS (
  SELECT DISTINCT ON (customer_id) customer_id, load_id, username, email, phone, first_name,
         last_name, city, street, street_number, zipcode, full_name, is_valid_email
  FROM silver_customers ORDER BY customer_id, load_id DESC)"""

_CTE_PRICED = """
priced AS (
  SELECT l.order_id, l.line_no, l.customer_id, l.order_date, l.order_year, l.order_month,
         l.order_day, l.product_id, l.quantity, c.price, c.category, c.price_category,
         CAST(l.quantity AS DECIMAL(20,0)) * c.price AS line_total
  FROM latest_lines l LEFT JOIN catalogue c ON l.product_id = c.product_id)"""

_CTE_GOLD = """
customer_revenue AS (
  SELECT customer_id, count(DISTINCT order_id) AS total_orders,
         CAST(sum(quantity) AS BIGINT) AS total_items,
         CAST(sum(line_total) AS DECIMAL(38,2)) AS total_revenue
  FROM priced GROUP BY customer_id),
product_totals AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
         count(DISTINCT order_id) AS total_orders
  FROM latest_lines GROUP BY product_id),
popular_products AS (
  SELECT t.product_id, t.total_quantity_sold, t.total_orders, c.title, c.category, c.price,
         CAST(CAST(t.total_quantity_sold AS DECIMAL(20,0)) * c.price AS DECIMAL(32,2)) AS total_revenue
  FROM product_totals t LEFT JOIN catalogue c ON t.product_id = c.product_id),
category_revenue AS (
  SELECT category, CAST(sum(line_total) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(quantity) AS BIGINT) AS total_units_sold,
         count(DISTINCT order_id) AS total_orders
  FROM priced GROUP BY category)"""

# Every stored copy: all silver lines against every stored silver product row.
_CTE_ALL_LOADS = """
all_pairs AS (
  SELECT l.order_id, l.customer_id, l.product_id, l.quantity, p.price, p.category, p.title,
         CAST(l.quantity AS DECIMAL(20,0)) * p.price AS line_total
  FROM silver_lines l LEFT JOIN banded_products p ON l.product_id = p.product_id)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_SALES = _with(_CTE_LINES, _CTE_PRODUCTS, _CTE_PRICED, _CTE_GOLD)

QUERIES: dict[str, str] = {}

QUERIES["bronze_orders"] = _with(_CTE_LINES) + """
SELECT order_id, customer_id, order_date, product_id, quantity FROM bronze_lines"""

QUERIES["cart_lines_positioned"] = _with(_CTE_LINES) + """
SELECT load_id, order_id, customer_id, order_date, line_no, product_id, quantity FROM bronze_lines"""

QUERIES["bronze_customers"] = """
SELECT id AS customer_id, username, email, phone, name.firstname AS first_name,
       name.lastname AS last_name, address.city AS city, address.street AS street,
       address.number AS street_number, address.zipcode AS zipcode
FROM user_records"""

QUERIES["bronze_products"] = """
SELECT id AS product_id, title, price, description, category, image,
       rating.rate AS rating_rate, struct_extract(rating, 'count') AS rating_count
FROM product_records"""

QUERIES["latest_cart_lines"] = _with(_CTE_LINES) + """
SELECT * FROM latest_lines"""

QUERIES["latest_products"] = _with(_CTE_PRODUCTS) + """
SELECT * FROM catalogue"""

QUERIES["latest_customers"] = _with(_CTE_CUSTOMERS) + """
SELECT * FROM current_customers"""

QUERIES["order_lines_priced"] = _with(_CTE_LINES, _CTE_PRODUCTS, _CTE_PRICED) + """
SELECT * FROM priced"""

QUERIES["gold_customer_revenue"] = _SALES + """
SELECT * FROM customer_revenue"""

QUERIES["gold_popular_products"] = _SALES + """
SELECT * FROM popular_products"""

QUERIES["gold_category_revenue"] = _SALES + """
SELECT * FROM category_revenue"""

QUERIES["gold_customer_revenue_all_loads"] = _with(_CTE_LINES, _CTE_PRODUCTS, _CTE_ALL_LOADS) + """
SELECT customer_id, count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_items,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS total_revenue
FROM all_pairs GROUP BY customer_id"""

QUERIES["gold_category_revenue_all_loads"] = _with(_CTE_LINES, _CTE_PRODUCTS, _CTE_ALL_LOADS) + """
SELECT category, CAST(sum(line_total) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold, count(DISTINCT order_id) AS total_orders
FROM all_pairs GROUP BY category"""

QUERIES["gold_popular_products_all_loads"] = _with(_CTE_LINES, _CTE_PRODUCTS) + """,
totals AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
         count(DISTINCT order_id) AS total_orders
  FROM silver_lines GROUP BY product_id)
SELECT t.product_id, t.total_quantity_sold, t.total_orders, p.title, p.category, p.price,
       CAST(CAST(t.total_quantity_sold AS DECIMAL(20,0)) * p.price AS DECIMAL(32,2)) AS total_revenue
FROM totals t LEFT JOIN banded_products p ON t.product_id = p.product_id"""

QUERIES["gold_totals_reconciliation"] = _SALES + """
SELECT 'gold/customer_revenue' AS table_name, CAST(sum(total_items) AS BIGINT) AS total_units,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue FROM customer_revenue
UNION ALL
SELECT 'gold/popular_products', CAST(sum(total_quantity_sold) AS BIGINT),
       CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM popular_products
UNION ALL
SELECT 'gold/category_revenue', CAST(sum(total_units_sold) AS BIGINT),
       CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM category_revenue"""

QUERIES["top_products_preview"] = _SALES + """
SELECT *, CAST(row_number() OVER (ORDER BY total_quantity_sold DESC NULLS LAST, product_id) AS INTEGER) AS rank
FROM popular_products ORDER BY total_quantity_sold DESC NULLS LAST, product_id LIMIT 5"""

QUERIES["top_categories_preview"] = _SALES + """
SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, category NULLS LAST) AS INTEGER) AS rank
FROM category_revenue ORDER BY total_revenue DESC NULLS LAST, category NULLS LAST LIMIT 5"""

QUERIES["top_customers_by_revenue"] = _SALES + """
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS rank, *
FROM customer_revenue WHERE total_revenue IS NOT NULL
ORDER BY total_revenue DESC, customer_id LIMIT 10"""

_REVENUE_MEASURES = """CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders"""

QUERIES["revenue_by_month"] = _SALES + f"""
SELECT order_year, order_month, {_REVENUE_MEASURES}
FROM priced GROUP BY order_year, order_month"""

QUERIES["category_revenue_by_month"] = _SALES + f"""
SELECT category, order_year, order_month, {_REVENUE_MEASURES}
FROM priced GROUP BY category, order_year, order_month"""

QUERIES["revenue_by_price_band"] = _SALES + f"""
SELECT price_category, {_REVENUE_MEASURES}
FROM priced GROUP BY price_category"""

QUERIES["daily_orders"] = _SALES + """
SELECT CAST(order_date AS DATE) AS order_day, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue
FROM priced GROUP BY CAST(order_date AS DATE)"""

QUERIES["category_customer_counts"] = _SALES + """
SELECT category, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
FROM priced GROUP BY category"""

QUERIES["product_share_of_category"] = _SALES + """,
per_product AS (
  SELECT category, product_id, CAST(sum(line_total) AS DECIMAL(38,2)) AS product_revenue
  FROM priced WHERE category IS NOT NULL GROUP BY category, product_id),
totals AS (
  SELECT category, CAST(sum(product_revenue) AS DECIMAL(38,2)) AS category_revenue
  FROM per_product GROUP BY category)
SELECT p.category, p.product_id, p.product_revenue, t.category_revenue,
       CASE WHEN t.category_revenue <> 0
            THEN CAST(p.product_revenue AS DOUBLE) / CAST(t.category_revenue AS DOUBLE) END AS share
FROM per_product p JOIN totals t ON p.category = t.category"""

QUERIES["product_pair_counts"] = _with(_CTE_LINES) + """,
basket AS (SELECT DISTINCT order_id, product_id FROM latest_lines)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS carts
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id"""

QUERIES["customer_first_last_order"] = _with(_CTE_LINES) + """
SELECT customer_id, min(order_date) AS first_order_at, max(order_date) AS last_order_at,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN order_date IS NOT NULL THEN order_id END) AS dated_orders
FROM latest_lines GROUP BY customer_id"""

QUERIES["orders_with_unknown_products"] = _SALES + """,
flagged AS (
  SELECT p.*, c.product_id IS NULL AS unknown
  FROM priced p LEFT JOIN catalogue c ON p.product_id = c.product_id)
SELECT order_id, max(customer_id) AS customer_id, count(*) AS lines,
       count(*) FILTER (WHERE unknown) AS unknown_lines,
       CAST(sum(CASE WHEN unknown THEN quantity END) AS BIGINT) AS unknown_units
FROM flagged GROUP BY order_id HAVING count(*) FILTER (WHERE unknown) > 0"""

QUERIES["products_never_sold"] = _with(_CTE_LINES, _CTE_PRODUCTS) + """
SELECT product_id, title, category, price, price_category FROM catalogue
WHERE product_id NOT IN (SELECT product_id FROM latest_lines)"""

QUERIES["price_rating_matrix"] = _with(_CTE_PRODUCTS) + """
SELECT price_category, rating_category, count(*) AS products
FROM catalogue GROUP BY price_category, rating_category"""

QUERIES["email_validity_summary"] = _with(_CTE_CUSTOMERS) + """
SELECT is_valid_email, count(*) AS customers FROM current_customers GROUP BY is_valid_email"""

QUERIES["customers_without_orders"] = _with(_CTE_LINES, _CTE_CUSTOMERS) + """
SELECT customer_id, full_name, email, city FROM current_customers
WHERE customer_id NOT IN (SELECT customer_id FROM latest_lines)"""

_PROFILE = """,
profile AS (
  SELECT r.customer_id, c.full_name, c.city, c.is_valid_email, r.total_orders, r.total_items,
         r.total_revenue
  FROM customer_revenue r LEFT JOIN current_customers c ON r.customer_id = c.customer_id)"""

QUERIES["customer_revenue_profile"] = _with(
    _CTE_LINES, _CTE_PRODUCTS, _CTE_PRICED, _CTE_GOLD, _CTE_CUSTOMERS) + _PROFILE + """
SELECT * FROM profile"""

QUERIES["revenue_by_city"] = _with(
    _CTE_LINES, _CTE_PRODUCTS, _CTE_PRICED, _CTE_GOLD, _CTE_CUSTOMERS) + _PROFILE + """
SELECT city, count(*) AS customers, CAST(sum(total_orders) AS BIGINT) AS orders,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue
FROM profile GROUP BY city"""

QUERIES["revenue_inflation_check"] = _with(
    _CTE_LINES, _CTE_PRODUCTS, _CTE_PRICED, _CTE_GOLD, _CTE_ALL_LOADS) + """,
inflated AS (
  SELECT customer_id, CAST(sum(line_total) AS DECIMAL(38,2)) AS all_loads_revenue
  FROM all_pairs GROUP BY customer_id)
SELECT r.customer_id, r.total_revenue AS latest_revenue, i.all_loads_revenue,
       CASE WHEN r.total_revenue <> 0
            THEN CAST(i.all_loads_revenue AS DOUBLE) / CAST(r.total_revenue AS DOUBLE) END AS factor
FROM customer_revenue r LEFT JOIN inflated i ON r.customer_id = i.customer_id"""

QUERIES["quarantine_order_lines"] = _with(_CTE_LINES) + """
SELECT load_id, order_id, customer_id, order_date, line_no, product_id, quantity,
       CASE WHEN order_id IS NULL THEN 'order_id' WHEN customer_id IS NULL THEN 'customer_id'
            ELSE 'product_id' END AS reason
FROM bronze_lines
WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL"""

QUERIES["feed_key_rejects"] = _with(_CTE_LINES) + f""",
line_counts AS (
  SELECT load_id, count(*) AS bronze_rows,
         count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL)
           AS rejected_rows
  FROM bronze_lines GROUP BY load_id)
SELECT 'orders' AS feed, l.load_id, coalesce(c.bronze_rows, 0) AS bronze_rows,
       coalesce(c.rejected_rows, 0) AS rejected_rows
FROM (SELECT DISTINCT load_id FROM carts) l LEFT JOIN line_counts c ON l.load_id IS NOT DISTINCT FROM c.load_id
UNION ALL
SELECT 'customers', {_STAMP}, count(*), count(*) FILTER (WHERE id IS NULL)
FROM user_records GROUP BY {_STAMP}
UNION ALL
SELECT 'products', {_STAMP}, count(*), count(*) FILTER (WHERE id IS NULL)
FROM product_records GROUP BY {_STAMP}"""

QUERIES["unparseable_order_dates"] = f"""
SELECT date AS raw_date, count(DISTINCT id) AS carts, count(*) AS records
FROM cart_records
WHERE id IS NOT NULL AND ({_parse_time('date')}) IS NULL
GROUP BY date"""

QUERIES["category_normalization"] = f"""
SELECT category AS raw_category, {_title('category')} AS category, count(DISTINCT id) AS products
FROM product_records WHERE id IS NOT NULL GROUP BY category"""

QUERIES["price_change_log"] = _with(_CTE_PRODUCTS) + """,
per_load AS (SELECT product_id, load_id, max(price) AS price FROM silver_products GROUP BY ALL),
walked AS (
  SELECT product_id, load_id,
         lag(load_id) OVER (PARTITION BY product_id ORDER BY load_id) AS prev_load_id,
         lag(price) OVER (PARTITION BY product_id ORDER BY load_id) AS old_price,
         price AS new_price
  FROM per_load)
SELECT * FROM walked
WHERE prev_load_id IS NOT NULL AND old_price IS DISTINCT FROM new_price"""

QUERIES["cart_changes_by_load"] = f"""
WITH recs AS (
  SELECT DISTINCT {_STAMP} AS load_id, id, userId, date, products, __v
  FROM cart_records WHERE id IS NOT NULL),
loads AS (
  SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS prev_load_id
  FROM (SELECT DISTINCT load_id FROM recs)),
cur AS (SELECT r.*, l.prev_load_id FROM recs r JOIN loads l USING (load_id)),
classified AS (
  SELECT l.load_id,
         (SELECT count(*) FROM cur c WHERE c.load_id = l.load_id AND NOT EXISTS (
            SELECT 1 FROM recs p WHERE p.load_id = l.prev_load_id AND p.id = c.id)) AS new_carts,
         (SELECT count(*) FROM recs p WHERE p.load_id = l.prev_load_id AND NOT EXISTS (
            SELECT 1 FROM recs c WHERE c.load_id = l.load_id AND c.id = p.id)) AS removed_carts,
         (SELECT count(*) FROM cur c JOIN recs p ON p.load_id = l.prev_load_id AND p.id = c.id
          WHERE c.load_id = l.load_id AND (c.userId IS DISTINCT FROM p.userId
             OR c.date IS DISTINCT FROM p.date OR c.products IS DISTINCT FROM p.products
             OR c.__v IS DISTINCT FROM p.__v)) AS changed_carts,
         (SELECT count(*) FROM cur c JOIN recs p ON p.load_id = l.prev_load_id AND p.id = c.id
          WHERE c.load_id = l.load_id AND NOT (c.userId IS DISTINCT FROM p.userId
             OR c.date IS DISTINCT FROM p.date OR c.products IS DISTINCT FROM p.products
             OR c.__v IS DISTINCT FROM p.__v)) AS unchanged_carts
  FROM loads l)
SELECT c.load_id, l.prev_load_id, c.new_carts, c.removed_carts, c.changed_carts, c.unchanged_carts
FROM classified c JOIN loads l USING (load_id)"""

QUERIES["customer_address_history"] = _with(_CTE_CUSTOMERS) + """,
per_load AS (
  SELECT customer_id, load_id, max({'c': city, 's': street, 'n': street_number, 'z': zipcode}) AS addr
  FROM silver_customers GROUP BY customer_id, load_id),
flagged AS (
  SELECT *, CASE WHEN lag(addr) OVER w IS NULL OR addr IS DISTINCT FROM lag(addr) OVER w
                 THEN 1 ELSE 0 END AS start
  FROM per_load WINDOW w AS (PARTITION BY customer_id ORDER BY load_id)),
runs AS (
  SELECT *, sum(start) OVER (PARTITION BY customer_id ORDER BY load_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged),
grouped AS (
  SELECT customer_id, run, min(load_id) AS valid_from_load, max(load_id) AS valid_to_load,
         any_value(addr) AS addr
  FROM runs GROUP BY customer_id, run)
SELECT customer_id, valid_from_load, valid_to_load, addr.c AS city, addr.s AS street,
       addr.n AS street_number, addr.z AS zipcode,
       valid_to_load = max(valid_to_load) OVER (PARTITION BY customer_id) AS is_current
FROM grouped"""

_COMMITS = """
WITH commits AS (
  SELECT DISTINCT ON (table_path, version) * FROM table_commits ORDER BY table_path, version),
parsed AS (
  SELECT regexp_extract(table_path, '^(.+)/([^/]+/[^/]+)$', 1) AS root,
         regexp_extract(table_path, '^(.+)/([^/]+/[^/]+)$', 2) AS table_name, *
  FROM commits)"""

QUERIES["latest_commits"] = _COMMITS + """,
expected AS (
  SELECT r.root, t.table_name
  FROM (SELECT DISTINCT root FROM parsed WHERE root <> '') r,
       (SELECT unnest(['bronze/orders', 'bronze/customers', 'bronze/products', 'silver/orders',
                       'silver/customers', 'silver/products', 'gold/customer_revenue',
                       'gold/popular_products', 'gold/category_revenue']) AS table_name) t),
newest AS (
  SELECT DISTINCT ON (root, table_name) root, table_name, version, commit_ts, operation
  FROM parsed ORDER BY root, table_name, version DESC)
SELECT e.root, e.table_name, CASE WHEN n.version IS NULL THEN 'missing' ELSE 'ok' END AS status,
       n.version, n.commit_ts, n.operation
FROM expected e LEFT JOIN newest n ON e.root = n.root AND e.table_name = n.table_name"""

QUERIES["table_version_history"] = _COMMITS + """
SELECT table_path, count(*) AS commits, min(version) AS first_version, max(version) AS last_version,
       max(version) - min(version) + 1 - count(*) AS missing_versions,
       arg_min(commit_ts, version) AS first_commit_ts, arg_max(commit_ts, version) AS last_commit_ts
FROM commits GROUP BY table_path"""

QUERIES["stream_restarts"] = _COMMITS + """,
streamed AS (
  SELECT *, row_number() OVER w AS rn, lag(query_id) OVER w AS prev_query_id
  FROM commits WHERE operation = 'STREAMING UPDATE'
  WINDOW w AS (PARTITION BY table_path ORDER BY version))
SELECT table_path, count(*) AS streaming_commits, count(DISTINCT query_id) AS query_ids,
       count(*) FILTER (WHERE rn > 1 AND query_id IS DISTINCT FROM prev_query_id) AS restarts,
       arg_max(query_id, version) AS last_query_id
FROM streamed GROUP BY table_path"""

QUERIES["table_freshness"] = _COMMITS + """,
last AS (
  SELECT root, table_name, arg_max(commit_ts, version) AS last_commit_ts
  FROM parsed WHERE root <> '' GROUP BY root, table_name)
SELECT l.root, l.table_name, l.last_commit_ts, r.root_last_commit_ts,
       CAST(floor((epoch_us(r.root_last_commit_ts) - epoch_us(l.last_commit_ts)) / 1000000) AS BIGINT)
         AS lag_seconds
FROM last l JOIN (SELECT root, max(last_commit_ts) AS root_last_commit_ts FROM last GROUP BY root) r
  ON l.root = r.root"""

QUERIES["rows_written_per_day"] = _COMMITS + """
SELECT table_path, CAST(timezone('UTC', commit_ts) AS DATE) AS commit_date, count(*) AS commits,
       CAST(sum(num_output_rows) AS BIGINT) AS rows_written,
       CAST(sum(num_files) AS BIGINT) AS files_written
FROM commits GROUP BY ALL"""

QUERIES["rejected_payloads"] = """
SELECT response_id, entity, http_status,
       CASE WHEN body IS NULL THEN 'null_body'
            WHEN regexp_matches(body, '^\\s*$') THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'not_json'
            ELSE 'not_array' END AS reason
FROM api_responses
WHERE body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'"""

QUERIES["rejected_payload_counts"] = """
WITH rejected AS (""" + QUERIES["rejected_payloads"] + """)
SELECT entity, reason, count(*) AS bodies FROM rejected GROUP BY entity, reason"""

QUERIES["late_arriving_carts"] = f"""
WITH keyed AS (
  SELECT {_STAMP} AS load_id, id, {_parse_time('date')} AS order_date
  FROM cart_records WHERE id IS NOT NULL AND {_STAMP} IS NOT NULL),
first AS (SELECT id, min(load_id) AS first_load_id FROM keyed GROUP BY id),
first_dates AS (
  SELECT k.id, k.load_id, max(k.order_date) AS order_date
  FROM keyed k JOIN first f ON k.id = f.id AND k.load_id = f.first_load_id GROUP BY k.id, k.load_id),
loads AS (
  SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS prev_load_id
  FROM (SELECT DISTINCT load_id FROM keyed)),
judged AS (
  SELECT d.id AS order_id, d.load_id AS first_load_id, l.prev_load_id, d.order_date,
         strptime(d.load_id, '%Y%m%d_%H%M%S') AS first_seen_at,
         strptime(l.prev_load_id, '%Y%m%d_%H%M%S') AS prev_seen_at
  FROM first_dates d JOIN loads l ON d.load_id = l.load_id)
SELECT order_id, first_load_id, prev_load_id, order_date, first_seen_at,
       CAST(floor((epoch_us(first_seen_at) - epoch_us(order_date)) / 86400000000) AS BIGINT) AS delay_days
FROM judged
WHERE prev_load_id IS NOT NULL AND order_date < prev_seen_at"""

QUERIES["customer_recency_frequency"] = _SALES + f""",
as_of AS (
  SELECT strptime(max({_STAMP}), '%Y%m%d_%H%M%S') AS as_of_ts FROM cart_records),
aged AS (
  SELECT p.*, (epoch_us(a.as_of_ts) - epoch_us(p.order_date)) / 86400000000 AS age_days, a.as_of_ts
  FROM priced p, as_of a)
SELECT customer_id, max(order_date) AS last_order_at,
       CAST(floor((epoch_us(any_value(as_of_ts)) - epoch_us(max(order_date))) / 86400000000) AS BIGINT)
         AS days_since_last_order,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN age_days >= 0 AND age_days < 30 THEN order_id END) AS orders_30d,
       count(DISTINCT CASE WHEN age_days >= 0 AND age_days < 90 THEN order_id END) AS orders_90d,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(CASE WHEN age_days >= 0 AND age_days < 90 THEN line_total END) AS DECIMAL(38,2)) AS revenue_90d
FROM aged GROUP BY customer_id"""
