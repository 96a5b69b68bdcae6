"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the tables registered as views under their own names
and is written independently of the Spark jobs, as a second statement of the
same rules: tests compare the job with it. DuckDB has no title-case
function, so city words are rebuilt from their first letter and the rest.
"""

from __future__ import annotations

_TS = (
    "CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime(replace(trim({c}, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
)
_TITLE = "array_to_string(list_transform(string_split({c}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def _ts(c: str) -> str:
    return _TS.format(c=c)


# Typed, validated rows of the three feeds with their batch order, the newest
# row per batch and key, the running state before each batch, the first
# failing batch, and from those the state, history and fact of the applied
# batches. Shared by the statements below.
REPLAY_CTES = f"""
WITH
c_typed AS (
  SELECT f.batch_id, b.seq,
         trim(customer_id, ' ') AS customer_id, trim(name, ' ') AS name,
         lower(trim(email, ' ')) AS email,
         {_TITLE.format(c="trim(city, ' ')")} AS city,
         upper(trim(tier, ' ')) AS tier,
         CASE WHEN lower(trim(is_deleted, ' ')) IN ('true', '1') THEN true
              WHEN lower(trim(is_deleted, ' ')) IN ('false', '0') THEN false END AS is_deleted,
         {_ts("updated_at")} AS updated_at
  FROM customer_feed f JOIN feed_batches b USING (batch_id)
),
c_valid AS (
  SELECT *, to_json({{'n': name, 'e': email, 'c': city, 't': tier, 'd': is_deleted}})::VARCHAR AS h, customer_id AS k
  FROM c_typed
  WHERE coalesce(customer_id, '') <> '' AND updated_at IS NOT NULL
    AND coalesce(regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'), false)
    AND coalesce(tier IN ('BASIC', 'GOLD', 'PLATINUM'), false) AND is_deleted IS NOT NULL
),
o_typed AS (
  SELECT f.batch_id, b.seq,
         trim(order_id, ' ') AS order_id, trim(customer_id, ' ') AS customer_id, trim(product_id, ' ') AS product_id,
         CASE WHEN regexp_full_match(trim(quantity, ' '), '[1-9][0-9]*') THEN try_cast(trim(quantity, ' ') AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(trim(unit_price, ' '), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN try_cast(round(try_cast(trim(unit_price, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS unit_price,
         {_ts("ordered_at")} AS ordered_at,
         {_ts("updated_at")} AS updated_at
  FROM order_feed f JOIN feed_batches b USING (batch_id)
),
o_valid AS (
  SELECT *, to_json({{'c': customer_id, 'p': product_id, 'q': quantity, 'u': unit_price, 'o': ordered_at}})::VARCHAR AS h, order_id AS k
  FROM (SELECT *, try_cast(CAST(quantity AS DECIMAL(38, 0)) * unit_price AS DECIMAL(20, 2)) AS order_amount FROM o_typed)
  WHERE coalesce(order_id, '') <> '' AND coalesce(customer_id, '') <> '' AND coalesce(product_id, '') <> ''
    AND quantity IS NOT NULL AND unit_price IS NOT NULL AND unit_price >= 0
    AND ordered_at IS NOT NULL AND updated_at IS NOT NULL AND order_amount IS NOT NULL
),
p_valid AS (
  SELECT *, to_json({{'n': product_name, 'c': category}})::VARCHAR AS h, product_id AS k
  FROM (
    SELECT f.batch_id, b.seq, trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name,
           trim(category, ' ') AS category, {_ts("updated_at")} AS updated_at
    FROM product_feed f JOIN feed_batches b USING (batch_id)
  )
  WHERE coalesce(product_id, '') <> '' AND coalesce(product_name, '') <> '' AND coalesce(category, '') <> ''
    AND updated_at IS NOT NULL
),
conflict_seqs AS (
  SELECT seq FROM c_valid GROUP BY seq, k, updated_at HAVING count(DISTINCT h) > 1
  UNION SELECT seq FROM o_valid GROUP BY seq, k, updated_at HAVING count(DISTINCT h) > 1
  UNION SELECT seq FROM p_valid GROUP BY seq, k, updated_at HAVING count(DISTINCT h) > 1
),
c_top AS (
  SELECT * FROM c_valid QUALIFY row_number() OVER (PARTITION BY batch_id, k ORDER BY updated_at DESC) = 1
),
c_new AS (
  SELECT *,
    max(updated_at) OVER (PARTITION BY k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ts,
    arg_max(h, updated_at) OVER (PARTITION BY k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_h
  FROM c_top
),
o_top AS (
  SELECT * FROM o_valid QUALIFY row_number() OVER (PARTITION BY batch_id, k ORDER BY updated_at DESC) = 1
),
o_new AS (
  SELECT *,
    max(updated_at) OVER (PARTITION BY k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ts,
    arg_max(h, updated_at) OVER (PARTITION BY k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_h
  FROM o_top
),
p_top AS (
  SELECT * FROM p_valid QUALIFY row_number() OVER (PARTITION BY batch_id, k ORDER BY updated_at DESC) = 1
),
p_new AS (
  SELECT *,
    max(updated_at) OVER (PARTITION BY k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ts,
    arg_max(h, updated_at) OVER (PARTITION BY k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_h
  FROM p_top
),
stale_seqs AS (
  SELECT seq FROM c_new WHERE updated_at < prev_ts OR (updated_at = prev_ts AND h <> prev_h)
  UNION SELECT seq FROM o_new WHERE updated_at < prev_ts OR (updated_at = prev_ts AND h <> prev_h)
  UNION SELECT seq FROM p_new WHERE updated_at < prev_ts OR (updated_at = prev_ts AND h <> prev_h)
),
stop AS (
  SELECT coalesce(min(seq), 1000000000) AS stop_seq FROM (SELECT seq FROM conflict_seqs UNION SELECT seq FROM stale_seqs)
),
silver_c AS (
  SELECT * FROM c_new, stop WHERE seq < stop_seq
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY updated_at DESC, seq ASC) = 1
),
silver_o AS (
  SELECT * FROM o_new, stop WHERE seq < stop_seq
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY updated_at DESC, seq ASC) = 1
),
silver_p AS (
  SELECT * FROM p_new, stop WHERE seq < stop_seq
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY updated_at DESC, seq ASC) = 1
),
hist AS (
  SELECT customer_id, name, email, city, tier, is_deleted, updated_at, updated_at AS valid_from,
         lead(updated_at) OVER (PARTITION BY customer_id ORDER BY seq) AS valid_to
  FROM c_new, stop
  WHERE seq < stop_seq AND (prev_ts IS NULL OR updated_at > prev_ts)
),
fact AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.ordered_at, o.quantity, o.unit_price, o.order_amount,
         p.product_name, p.category, v.valid_from AS version_from, v.city AS customer_city_at_order,
         v.tier AS customer_tier_at_order, o.batch_id
  FROM silver_o o
  LEFT JOIN silver_p p ON o.product_id = p.product_id
  LEFT JOIN hist v ON o.customer_id = v.customer_id AND o.ordered_at >= v.valid_from
       AND (v.valid_to IS NULL OR o.ordered_at < v.valid_to) AND NOT v.is_deleted
)
"""

BATCH_METRICS_SQL = (
    REPLAY_CTES
    + """
, inputs AS (
  SELECT batch_id, 'customers' AS entity, count(*) AS input FROM customer_feed GROUP BY batch_id
  UNION ALL SELECT batch_id, 'orders', count(*) FROM order_feed GROUP BY batch_id
  UNION ALL SELECT batch_id, 'products', count(*) FROM product_feed GROUP BY batch_id
),
valid AS (
  SELECT batch_id, 'customers' AS entity, count(*) AS n, count(DISTINCT k) AS acc FROM c_valid GROUP BY batch_id
  UNION ALL SELECT batch_id, 'orders', count(*), count(DISTINCT k) FROM o_valid GROUP BY batch_id
  UNION ALL SELECT batch_id, 'products', count(*), count(DISTINCT k) FROM p_valid GROUP BY batch_id
),
conf AS (
  SELECT batch_id, 'customers' AS entity, count(*) AS c FROM (SELECT batch_id FROM c_valid GROUP BY batch_id, k, updated_at HAVING count(DISTINCT h) > 1) GROUP BY batch_id
  UNION ALL SELECT batch_id, 'orders', count(*) FROM (SELECT batch_id FROM o_valid GROUP BY batch_id, k, updated_at HAVING count(DISTINCT h) > 1) GROUP BY batch_id
  UNION ALL SELECT batch_id, 'products', count(*) FROM (SELECT batch_id FROM p_valid GROUP BY batch_id, k, updated_at HAVING count(DISTINCT h) > 1) GROUP BY batch_id
),
grid AS (SELECT batch_id, e AS entity FROM feed_batches, (VALUES ('customers'), ('orders'), ('products')) t(e))
SELECT g.batch_id, g.entity, coalesce(i.input, 0) AS input, coalesce(v.acc, 0) AS accepted_unique,
       coalesce(i.input, 0) - coalesce(v.n, 0) AS rejected, coalesce(c.c, 0) AS conflicts
FROM grid g LEFT JOIN inputs i USING (batch_id, entity) LEFT JOIN valid v USING (batch_id, entity)
LEFT JOIN conf c USING (batch_id, entity)
"""
)

REVENUE_BY_CITY_SQL = (
    REPLAY_CTES
    + """
SELECT customer_city_at_order, count(*) AS order_count, CAST(sum(order_amount) AS DECIMAL(30, 2)) AS revenue
FROM fact GROUP BY customer_city_at_order
"""
)

SILVER_CUSTOMERS_SQL = (
    REPLAY_CTES
    + """
SELECT customer_id, name, email, city, tier, is_deleted, updated_at, batch_id FROM silver_c
"""
)

SILVER_ORDERS_SQL = (
    REPLAY_CTES
    + """
SELECT order_id, customer_id, product_id, quantity, unit_price, ordered_at, updated_at, order_amount, batch_id FROM silver_o
"""
)

SILVER_PRODUCTS_SQL = (
    REPLAY_CTES
    + """
SELECT product_id, product_name, category, updated_at, batch_id FROM silver_p
"""
)

HISTORY_BACKFILL_SQL = (
    REPLAY_CTES
    + """
SELECT customer_id, name, email, city, tier, is_deleted, updated_at, valid_from, valid_to FROM hist
"""
)

HISTORY_SUMMARY_SQL = (
    REPLAY_CTES
    + """
SELECT (SELECT count(*) FROM hist) AS history_rows,
       (SELECT count(DISTINCT customer_id) FROM hist) AS customers,
       (SELECT count(*) FROM hist WHERE valid_to IS NULL) AS current_customers,
       (SELECT count(*) FROM hist WHERE valid_to IS NULL AND is_deleted) AS tombstones,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM hist GROUP BY customer_id)) AS max_versions,
       (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT CAST(coalesce(sum(order_amount), 0) AS DECIMAL(30, 2)) FROM fact) AS total_revenue
"""
)

REVENUE_BY_TIER_AT_ORDER_SQL = (
    REPLAY_CTES
    + """
SELECT customer_tier_at_order, count(*) AS order_count, CAST(sum(order_amount) AS DECIMAL(30, 2)) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM fact GROUP BY customer_tier_at_order
"""
)

ORPHAN_RATE_BY_BATCH_SQL = (
    REPLAY_CTES
    + """
SELECT batch_id, count(*) AS orders,
       count(*) FILTER (WHERE version_from IS NULL) AS missing_customer,
       count(*) FILTER (WHERE product_name IS NULL) AS missing_product,
       CAST(count(*) FILTER (WHERE version_from IS NULL OR product_name IS NULL) AS DOUBLE) / count(*) AS missing_share
FROM fact GROUP BY batch_id
"""
)

CONFORM_PRODUCTS_SQL = f"""
WITH typed AS (
  SELECT batch_id, trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name,
         trim(category, ' ') AS category, {_ts("updated_at")} AS updated_at
  FROM product_feed
),
valid AS (
  SELECT * FROM typed
  WHERE coalesce(product_id, '') <> '' AND coalesce(product_name, '') <> '' AND coalesce(category, '') <> ''
    AND updated_at IS NOT NULL
),
bad_batches AS (
  SELECT DISTINCT batch_id FROM valid GROUP BY batch_id, product_id, updated_at
  HAVING count(DISTINCT to_json({{'n': product_name, 'c': category}})::VARCHAR) > 1
)
SELECT batch_id, product_id, product_name, category, updated_at FROM valid
WHERE batch_id NOT IN (SELECT batch_id FROM bad_batches)
QUALIFY row_number() OVER (PARTITION BY batch_id, product_id ORDER BY updated_at DESC) = 1
"""

QUARANTINE_PRODUCTS_SQL = f"""
WITH typed AS (
  SELECT batch_id, trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name,
         trim(category, ' ') AS category, {_ts("updated_at")} AS updated_at,
         to_json({{'category': category, 'product_id': product_id, 'product_name': product_name,
                   'updated_at': updated_at}})::VARCHAR AS raw
  FROM product_feed
),
ruled AS (
  SELECT *, list_filter([
      CASE WHEN coalesce(category, '') = '' THEN 'category_empty' END,
      CASE WHEN coalesce(product_id, '') = '' THEN 'key_empty' END,
      CASE WHEN coalesce(product_name, '') = '' THEN 'product_name_empty' END,
      CASE WHEN updated_at IS NULL THEN 'updated_at_invalid' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM typed
)
SELECT batch_id, product_id, product_name, category, updated_at, raw,
       'contract_validation_failed' AS reject_reason, failed_rules
FROM ruled WHERE len(failed_rules) > 0
"""

QUARANTINE_CUSTOMERS_SQL = f"""
WITH typed AS (
  SELECT batch_id, trim(customer_id, ' ') AS customer_id, trim(name, ' ') AS name,
         lower(trim(email, ' ')) AS email, {_TITLE.format(c="trim(city, ' ')")} AS city,
         upper(trim(tier, ' ')) AS tier,
         CASE WHEN lower(trim(is_deleted, ' ')) IN ('true', '1') THEN true
              WHEN lower(trim(is_deleted, ' ')) IN ('false', '0') THEN false END AS is_deleted,
         {_ts("updated_at")} AS updated_at,
         to_json({{'city': city, 'customer_id': customer_id, 'email': email, 'is_deleted': is_deleted,
                   'name': name, 'tier': tier, 'updated_at': updated_at}})::VARCHAR AS raw
  FROM customer_feed
),
ruled AS (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'), false) THEN 'email_invalid' END,
      CASE WHEN is_deleted IS NULL THEN 'is_deleted_invalid' END,
      CASE WHEN coalesce(customer_id, '') = '' THEN 'key_empty' END,
      CASE WHEN NOT coalesce(tier IN ('BASIC', 'GOLD', 'PLATINUM'), false) THEN 'tier_invalid' END,
      CASE WHEN updated_at IS NULL THEN 'updated_at_invalid' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM typed
)
SELECT batch_id, customer_id, name, email, city, tier, is_deleted, updated_at, raw,
       'contract_validation_failed' AS reject_reason, failed_rules
FROM ruled WHERE len(failed_rules) > 0
"""

DUPLICATE_ROWS_SQL = """
WITH lines AS (
  SELECT batch_id, 'customers' AS entity,
         to_json({'city': city, 'customer_id': customer_id, 'email': email, 'is_deleted': is_deleted,
                  'name': name, 'tier': tier, 'updated_at': updated_at})::VARCHAR AS line
  FROM customer_feed
  UNION ALL
  SELECT batch_id, 'orders',
         to_json({'customer_id': customer_id, 'order_id': order_id, 'ordered_at': ordered_at, 'product_id': product_id,
                  'quantity': quantity, 'unit_price': unit_price, 'updated_at': updated_at})::VARCHAR
  FROM order_feed
  UNION ALL
  SELECT batch_id, 'products',
         to_json({'category': category, 'product_id': product_id, 'product_name': product_name,
                  'updated_at': updated_at})::VARCHAR
  FROM product_feed
)
SELECT batch_id, entity, line, count(*) AS copies FROM lines GROUP BY ALL HAVING count(*) >= 2
"""

REJECT_RATES_SQL = f"""
WITH o AS (
  SELECT batch_id, trim(order_id, ' ') AS order_id, trim(customer_id, ' ') AS customer_id, trim(product_id, ' ') AS product_id,
         CASE WHEN regexp_full_match(trim(quantity, ' '), '[1-9][0-9]*') THEN try_cast(trim(quantity, ' ') AS INTEGER) END AS q,
         CASE WHEN regexp_full_match(trim(unit_price, ' '), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN try_cast(round(try_cast(trim(unit_price, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS p,
         {_ts("ordered_at")} AS ordered_at, {_ts("updated_at")} AS updated_at
  FROM order_feed
),
o_rules AS (
  SELECT batch_id, 'orders' AS entity, list_filter([
      CASE WHEN q IS NOT NULL AND p IS NOT NULL AND p >= 0
                AND try_cast(CAST(q AS DECIMAL(38, 0)) * p AS DECIMAL(20, 2)) IS NULL THEN 'amount_overflow' END,
      CASE WHEN coalesce(customer_id, '') = '' THEN 'customer_id_empty' END,
      CASE WHEN coalesce(order_id, '') = '' THEN 'key_empty' END,
      CASE WHEN ordered_at IS NULL THEN 'ordered_at_invalid' END,
      CASE WHEN coalesce(product_id, '') = '' THEN 'product_id_empty' END,
      CASE WHEN q IS NULL THEN 'quantity_invalid' END,
      CASE WHEN p IS NULL OR p < 0 THEN 'unit_price_invalid' END,
      CASE WHEN updated_at IS NULL THEN 'updated_at_invalid' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM o
),
rules AS (
  SELECT batch_id, 'customers' AS entity, failed_rules FROM ({QUARANTINE_CUSTOMERS_SQL.replace("WHERE len(failed_rules) > 0", "")})
  UNION ALL SELECT batch_id, 'products', failed_rules FROM ({QUARANTINE_PRODUCTS_SQL.replace("WHERE len(failed_rules) > 0", "")})
  UNION ALL SELECT batch_id, entity, failed_rules FROM o_rules
),
inputs AS (SELECT batch_id, entity, count(*) AS input FROM rules GROUP BY ALL),
broken AS (SELECT batch_id, entity, unnest(failed_rules) AS rule FROM rules)
SELECT b.batch_id, b.entity, b.rule, count(*) AS rejected, any_value(i.input) AS input,
       CAST(count(*) AS DOUBLE) / any_value(i.input) AS share
FROM broken b JOIN inputs i USING (batch_id, entity)
GROUP BY b.batch_id, b.entity, b.rule
"""

APPROX_HOT_CUSTOMERS_SQL = """
WITH o AS (
  SELECT batch_id, trim(customer_id, ' ') AS customer_id FROM order_feed
  WHERE coalesce(trim(customer_id, ' '), '') <> ''
),
n AS (SELECT batch_id, count(*) AS batch_rows FROM o GROUP BY batch_id)
SELECT batch_id, customer_id, count(*) AS rows_approx, any_value(batch_rows) AS batch_rows
FROM o JOIN n USING (batch_id)
GROUP BY batch_id, customer_id
HAVING count(*) >= 0.01 * any_value(batch_rows)
"""

FILE_CHECKSUMS_SQL = """
SELECT path, count(*) AS files,
       CASE WHEN count(*) = 1 THEN min(sha256(content)) END AS sha256,
       CASE WHEN count(*) = 1 THEN 'ok' ELSE 'ambiguous' END AS status
FROM landed_files GROUP BY path
"""

REVENUE_BY_CITY_MONTH_SQL = (
    REPLAY_CTES
    + """
SELECT strftime(ordered_at, '%Y-%m') AS month, customer_city_at_order, count(*) AS order_count,
       CAST(sum(order_amount) AS DECIMAL(30, 2)) AS revenue
FROM fact GROUP BY ALL
"""
)

REVENUE_BY_CATEGORY_MONTH_SQL = (
    REPLAY_CTES
    + """
SELECT strftime(ordered_at, '%Y-%m') AS month, category, count(*) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(order_amount) AS DECIMAL(30, 2)) AS revenue
FROM fact GROUP BY ALL
"""
)

CHECK_ORPHANS_SQL = (
    REPLAY_CTES
    + """
SELECT order_id, customer_id, product_id, ordered_at, version_from IS NULL AS missing_customer,
       product_name IS NULL AS missing_product
FROM fact WHERE version_from IS NULL OR product_name IS NULL
"""
)

CUSTOMER_AS_OF_SQL = (
    REPLAY_CTES
    + """
SELECT customer_id, name, email, city, tier, is_deleted, valid_from FROM hist
WHERE valid_from <= TIMESTAMP '2025-07-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2025-07-01 00:00:00' < valid_to)
"""
)

TOMBSTONE_ORDERS_SQL = (
    REPLAY_CTES
    + """
SELECT o.order_id, o.customer_id, o.ordered_at, o.order_amount, h.valid_from AS tombstone_from, h.valid_to AS tombstone_to
FROM silver_o o JOIN hist h ON o.customer_id = h.customer_id AND h.is_deleted
 AND o.ordered_at >= h.valid_from AND (h.valid_to IS NULL OR o.ordered_at < h.valid_to)
"""
)

CITY_MOVES_SQL = (
    REPLAY_CTES
    + """
, moves AS (
  SELECT city AS from_city,
         lead(city) OVER (PARTITION BY customer_id ORDER BY valid_from) AS to_city,
         lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS next_from
  FROM hist
)
SELECT strftime(next_from, '%Y-%m') AS month, from_city, to_city, count(*) AS moves
FROM moves WHERE next_from IS NOT NULL AND from_city IS DISTINCT FROM to_city
GROUP BY ALL
"""
)

CONFORM_CUSTOMERS_SQL = (
    REPLAY_CTES
    + """
, bad AS (SELECT DISTINCT batch_id FROM c_valid GROUP BY batch_id, k, updated_at HAVING count(DISTINCT h) > 1)
SELECT batch_id, customer_id, name, email, city, tier, is_deleted, updated_at FROM c_top
WHERE batch_id NOT IN (SELECT batch_id FROM bad)
"""
)

CONFORM_ORDERS_SQL = (
    REPLAY_CTES
    + """
, bad AS (SELECT DISTINCT batch_id FROM o_valid GROUP BY batch_id, k, updated_at HAVING count(DISTINCT h) > 1)
SELECT batch_id, order_id, customer_id, product_id, quantity, unit_price, ordered_at, updated_at, order_amount FROM o_top
WHERE batch_id NOT IN (SELECT batch_id FROM bad)
"""
)

# Query name -> reference SQL.
BY_QUERY = {
    "revenue_by_city": REVENUE_BY_CITY_SQL,
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_orders": SILVER_ORDERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "history_backfill": HISTORY_BACKFILL_SQL,
    "history_summary": HISTORY_SUMMARY_SQL,
    "revenue_by_tier_at_order": REVENUE_BY_TIER_AT_ORDER_SQL,
    "revenue_by_city_month": REVENUE_BY_CITY_MONTH_SQL,
    "revenue_by_category_month": REVENUE_BY_CATEGORY_MONTH_SQL,
    "check_orphans": CHECK_ORPHANS_SQL,
    "customer_as_of": CUSTOMER_AS_OF_SQL,
    "tombstone_orders": TOMBSTONE_ORDERS_SQL,
    "city_moves": CITY_MOVES_SQL,
    "orphan_rate_by_batch": ORPHAN_RATE_BY_BATCH_SQL,
    "conform_products": CONFORM_PRODUCTS_SQL,
    "quarantine_products": QUARANTINE_PRODUCTS_SQL,
    "quarantine_customers": QUARANTINE_CUSTOMERS_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "batch_metrics": BATCH_METRICS_SQL,
    "reject_rates": REJECT_RATES_SQL,
    "conform_customers": CONFORM_CUSTOMERS_SQL,
    "conform_orders": CONFORM_ORDERS_SQL,
    "approx_hot_customers": APPROX_HOT_CUSTOMERS_SQL,
}


def all_sql() -> dict[str, str]:
    return dict(BY_QUERY)
