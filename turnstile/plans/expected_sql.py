"""Expected results stated in SQL (DuckDB dialect) for the core, audit and serving jobs.

Each constant is one statement over the source tables registered as views under
their own names (`ledger_topic`, `master_topics`, ...). The tests run these in
DuckDB and compare the answers with the Spark jobs; the Spark jobs never use them.
"""

from __future__ import annotations

# Label cleaning rule: NULL, blank after trimming spaces, or a "not set" token -> UNKNOWN.
_CLEAN = (
    "CASE WHEN {x} IS NULL OR trim({x}, ' ') = '' "
    "OR lower(trim({x}, ' ')) IN ('na', 'n/a', 'nav', 'non affecter', 'non affecté') "
    "THEN 'UNKNOWN' ELSE {x} END"
)


def clean(x: str) -> str:
    return _CLEAN.format(x=x)


LEDGER_MESSAGES_CTE = """
lm_raw AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         CASE WHEN value IS NOT NULL AND json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS doc
  FROM ledger_topic
),
lm_img AS (
  SELECT *,
    CASE WHEN json_type(doc, '$.payload.after') = 'OBJECT' THEN json_extract(doc, '$.payload.after')
         WHEN json_type(doc, '$.payload.before') = 'OBJECT' THEN json_extract(doc, '$.payload.before') END AS img
  FROM lm_raw
),
ledger_messages AS (
  SELECT topic, "partition", "offset", "timestamp" AS message_time,
    TRY_CAST(json_extract_string(img, '$."Posting Date"') AS BIGINT) AS posting_date,
    TRY_CAST(json_extract_string(img, '$."Document Type"') AS INTEGER) AS document_type,
    json_extract_string(img, '$."Item No_"') AS item_no,
    json_extract_string(img, '$."Source No_"') AS source_no,
    TRY_CAST(json_extract_string(img, '$."Sales Amount (Actual)"') AS DOUBLE) AS sales_amount,
    TRY_CAST(json_extract_string(img, '$."Cost Amount (Actual)"') AS DOUBLE) AS cost_amount,
    TRY_CAST(json_extract_string(img, '$."Purchase Amount (Actual)"') AS DOUBLE) AS purchase_amount,
    TRY_CAST(json_extract_string(img, '$."Item Ledger Entry Quantity"') AS DOUBLE) AS quantity,
    json_extract_string(img, '$."Salespers__Purch_ Code"') AS salesperson_code,
    json_extract_string(img, '$."Location Code"') AS location_code,
    json_extract_string(img, '$."Document No_"') AS document_no
  FROM lm_img
)"""

TRANSACTIONS_CTE = LEDGER_MESSAGES_CTE + """,
transactions AS (
  SELECT topic, "partition", "offset",
    make_timestamptz(posting_date * 1000) AS transaction_date,
    item_no, location_code, document_no,
    CASE document_type WHEN 2 THEN 'SALE' WHEN 4 THEN 'SALE_RETURN' WHEN 6 THEN 'PURCHASE'
         WHEN 8 THEN 'PURCHASE_RETURN' ELSE 'OTHER' END AS transaction_type,
    CASE WHEN document_type = 2 THEN sales_amount WHEN document_type = 4 THEN -abs(sales_amount)
         ELSE 0.0 END AS sales_turnover,
    CASE WHEN document_type = 6 THEN coalesce(purchase_amount, cost_amount)
         WHEN document_type = 8 THEN -abs(coalesce(purchase_amount, cost_amount)) ELSE 0.0 END AS purchase_turnover,
    quantity,
    CASE WHEN document_type IN (2, 4) THEN source_no ELSE 'OTHER' END AS customer_no,
    CASE WHEN document_type IN (6, 8) THEN source_no ELSE 'OTHER' END AS vendor_no,
    CASE WHEN document_type IN (2, 4) THEN salesperson_code ELSE 'OTHER' END AS salesperson_code
  FROM ledger_messages
)"""

_P = "erpcdc.ERPDB.dbo.KESTREL_TRADING_"

DIMENSIONS_CTE = f"""
mm_raw AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN value IS NOT NULL AND json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS doc
  FROM master_topics
),
mm AS (
  SELECT *, json_extract_string(doc, '$.payload.op') AS op,
    CASE WHEN json_type(doc, '$.payload.after') = 'OBJECT' THEN json_extract(doc, '$.payload.after')
         WHEN json_type(doc, '$.payload.before') = 'OBJECT' THEN json_extract(doc, '$.payload.before') END AS img
  FROM mm_raw
),
tagged AS (
  SELECT * FROM (
    SELECT CASE topic WHEN '{_P}Item' THEN 'item' WHEN '{_P}Customer' THEN 'customer'
             WHEN '{_P}Vendor' THEN 'vendor' WHEN '{_P}Salesperson_Purchaser' THEN 'salesperson'
             WHEN '{_P}Location' THEN 'location' WHEN '{_P}Item_Category' THEN 'category'
             WHEN '{_P}Product_Group' THEN 'group' END AS dimension,
           "partition", "offset", "timestamp", op, img
    FROM mm) t
  WHERE dimension IS NOT NULL
),
keyed AS (
  SELECT dimension,
    CASE WHEN dimension IN ('item', 'customer', 'vendor') THEN json_extract_string(img, '$.No_')
         ELSE json_extract_string(img, '$.Code') END AS key,
    CASE dimension WHEN 'item' THEN json_extract_string(img, '$.Description')
         WHEN 'customer' THEN json_extract_string(img, '$.Name')
         WHEN 'category' THEN json_extract_string(img, '$.Description')
         WHEN 'group' THEN json_extract_string(img, '$.Description')
         ELSE json_extract_string(img, '$.Name') END AS raw_1,
    CASE dimension WHEN 'item' THEN json_extract_string(img, '$."Item Category Code"')
         WHEN 'customer' THEN json_extract_string(img, '$.City') END AS raw_2,
    CASE dimension WHEN 'item' THEN json_extract_string(img, '$."Product Group Code"')
         WHEN 'customer' THEN json_extract_string(img, '$."Country_Region Code"') END AS raw_3,
    "partition", "offset", "timestamp", op
  FROM tagged
),
per_partition AS (
  SELECT * FROM keyed WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dimension, key, "partition" ORDER BY "offset" DESC) = 1
),
latest AS (
  SELECT * FROM per_partition
  QUALIFY row_number() OVER (PARTITION BY dimension, key ORDER BY "timestamp" DESC, "partition" DESC) = 1
),
dim_state AS (
  SELECT dimension, key, {clean('raw_1')} AS label_1,
    CASE WHEN dimension IN ('item', 'customer') THEN {clean('raw_2')} END AS label_2,
    CASE WHEN dimension IN ('item', 'customer') THEN {clean('raw_3')} END AS label_3,
    "partition" AS last_partition, "offset" AS last_offset, op = 'd' AS deleted
  FROM latest
)"""

LEDGER_TRANSACTIONS_SQL = "WITH " + TRANSACTIONS_CTE + "\nSELECT * FROM transactions"

ITEM_DIMENSION_SQL = "WITH " + DIMENSIONS_CTE + """
SELECT key AS dim_item_no, label_1 AS item_name, label_2 AS item_category_code_from_item,
       label_3 AS item_group_code_from_item FROM dim_state WHERE dimension = 'item'"""

CUSTOMER_DIMENSION_SQL = "WITH " + DIMENSIONS_CTE + """
SELECT key AS dim_cust_no, label_1 AS customer_name, label_2 AS customer_city, label_3 AS customer_country
FROM dim_state WHERE dimension = 'customer'"""

VENDOR_DIMENSION_SQL = "WITH " + DIMENSIONS_CTE + """
SELECT key AS dim_vend_no, label_1 AS vendor_name FROM dim_state WHERE dimension = 'vendor'"""

CODE_DIMENSIONS_SQL = "WITH " + DIMENSIONS_CTE + """
SELECT dimension, key AS code, label_1 AS name FROM dim_state
WHERE dimension IN ('salesperson', 'location', 'category', 'group')"""

_LABELS = [
    "item_name", "item_category_name", "item_group_name", "customer_name", "customer_city",
    "customer_country", "vendor_name", "salesperson_name", "location_name",
]

EVENTS_CTE = TRANSACTIONS_CTE + "," + DIMENSIONS_CTE + f""",
enriched AS (
  SELECT t.transaction_date AS __time, t.item_no,
    {clean('i.label_1')} AS item_name,
    i.label_2 AS item_category_code_from_item,
    {clean('c.label_1')} AS item_category_name,
    i.label_3 AS item_group_code_from_item,
    {clean('g.label_1')} AS item_group_name,
    t.customer_no, {clean('cu.label_1')} AS customer_name, {clean('cu.label_2')} AS customer_city,
    {clean('cu.label_3')} AS customer_country,
    t.vendor_no, {clean('v.label_1')} AS vendor_name,
    t.salesperson_code, {clean('s.label_1')} AS salesperson_name,
    t.location_code, {clean('l.label_1')} AS location_name,
    t.document_no, t.transaction_type, t.sales_turnover, t.purchase_turnover, t.quantity
  FROM transactions t
  LEFT JOIN (SELECT * FROM dim_state WHERE dimension = 'item') i ON t.item_no = i.key
  LEFT JOIN (SELECT * FROM dim_state WHERE dimension = 'customer') cu ON t.customer_no = cu.key
  LEFT JOIN (SELECT * FROM dim_state WHERE dimension = 'vendor') v ON t.vendor_no = v.key
  LEFT JOIN (SELECT * FROM dim_state WHERE dimension = 'salesperson') s ON t.salesperson_code = s.key
  LEFT JOIN (SELECT * FROM dim_state WHERE dimension = 'location') l ON t.location_code = l.key
  LEFT JOIN (SELECT * FROM dim_state WHERE dimension = 'category') c ON i.label_2 = c.key
  LEFT JOIN (SELECT * FROM dim_state WHERE dimension = 'group') g ON i.label_3 = g.key
)"""

_DIMS = (
    "item_no, item_name, item_category_code_from_item, item_category_name, item_group_code_from_item, "
    "item_group_name, customer_no, customer_name, customer_city, customer_country, vendor_no, vendor_name, "
    "salesperson_code, salesperson_name, location_code, location_name, document_no, transaction_type"
)

CUBE_CTE = EVENTS_CTE + f""",
cube AS (
  SELECT __time, {_DIMS},
    sum(sales_turnover) AS total_sales_turnover, sum(purchase_turnover) AS total_purchase_turnover,
    sum(quantity) AS total_quantity, count(*) AS transaction_count,
    CAST(timezone('UTC', __time) AS DATE) AS day
  FROM enriched WHERE __time IS NOT NULL
  GROUP BY ALL
)"""

TURNOVER_BATCH_ENRICH_SQL = "WITH " + EVENTS_CTE + "\nSELECT * FROM enriched"

TURNOVER_CUBE_SQL = "WITH " + CUBE_CTE + "\nSELECT * FROM cube"

_MONTH = "CAST(date_trunc('month', timezone('UTC', __time)) AS DATE)"

MONTHLY_CATEGORY_TURNOVER_SQL = "WITH " + CUBE_CTE + f"""
SELECT {_MONTH} AS month, item_category_name, sum(total_sales_turnover) AS sales,
       sum(total_purchase_turnover) AS purchases, CAST(sum(transaction_count) AS BIGINT) AS events
FROM cube GROUP BY 1, 2"""

DAILY_TURNOVER_SERIES_SQL = "WITH " + CUBE_CTE + """
SELECT day, transaction_type, sum(total_sales_turnover) AS sales, sum(total_purchase_turnover) AS purchases,
       sum(total_quantity) AS quantity, CAST(sum(transaction_count) AS BIGINT) AS events
FROM cube GROUP BY 1, 2"""

TIME_RANGE_TOTALS_SQL = "WITH " + CUBE_CTE + """
SELECT transaction_type, sum(total_sales_turnover) AS sales, sum(total_purchase_turnover) AS purchases,
       sum(total_quantity) AS quantity, CAST(sum(transaction_count) AS BIGINT) AS events
FROM cube WHERE __time >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND __time < TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY 1"""

NET_TURNOVER_BY_CATEGORY_SQL = "WITH " + CUBE_CTE + """
SELECT item_category_name, gross_sales, returns, net_sales, net_purchases,
       CASE WHEN gross_sales <> 0 THEN returns / gross_sales END AS return_rate, events
FROM (
  SELECT item_category_name,
    sum(CASE WHEN transaction_type = 'SALE' THEN total_sales_turnover END) AS gross_sales,
    -sum(CASE WHEN transaction_type = 'SALE_RETURN' THEN total_sales_turnover END) AS returns,
    sum(total_sales_turnover) AS net_sales, sum(total_purchase_turnover) AS net_purchases,
    CAST(sum(transaction_count) AS BIGINT) AS events
  FROM cube GROUP BY 1) s"""

TOP_CUSTOMERS_BY_SALES_SQL = "WITH " + CUBE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC, customer_no) AS INTEGER) AS rank_no,
       customer_no, customer_name, net_sales
FROM (
  SELECT customer_no, max(customer_name) AS customer_name, sum(total_sales_turnover) AS net_sales
  FROM cube WHERE transaction_type IN ('SALE', 'SALE_RETURN') AND customer_no IS NOT NULL
  GROUP BY 1 HAVING sum(total_sales_turnover) IS NOT NULL) s
QUALIFY rank_no <= 20"""

SALESPERSON_CUSTOMER_FLOWS_SQL = "WITH " + CUBE_CTE + """
SELECT salesperson_name AS source, customer_country AS target, sum(total_sales_turnover) AS weight,
       CAST(sum(transaction_count) AS BIGINT) AS events
FROM cube WHERE transaction_type IN ('SALE', 'SALE_RETURN') GROUP BY 1, 2"""

DOCUMENT_TOTALS_SQL = "WITH " + CUBE_CTE + """
SELECT document_no, min(__time) AS first_time, max(__time) AS last_time,
       count(DISTINCT transaction_type) AS types, sum(total_sales_turnover) AS sales,
       sum(total_purchase_turnover) AS purchases, sum(total_quantity) AS quantity,
       CAST(sum(transaction_count) AS BIGINT) AS lines
FROM cube GROUP BY 1"""

DISTINCT_CUSTOMERS_EXACT_SQL = "WITH " + CUBE_CTE + f"""
SELECT {_MONTH} AS month, count(DISTINCT customer_no) AS customers, count(DISTINCT document_no) AS documents
FROM cube WHERE transaction_type IN ('SALE', 'SALE_RETURN') AND customer_no IS NOT NULL GROUP BY 1"""

LOCATION_QUANTITY_MOVEMENT_SQL = "WITH " + CUBE_CTE + f"""
SELECT {_MONTH} AS month, location_code, item_no, sum(total_quantity) AS quantity,
       CAST(sum(transaction_count) AS BIGINT) AS events
FROM cube GROUP BY 1, 2, 3"""

ORACLES = {
    "ledger_transactions": LEDGER_TRANSACTIONS_SQL,
    "item_dimension": ITEM_DIMENSION_SQL,
    "customer_dimension": CUSTOMER_DIMENSION_SQL,
    "vendor_dimension": VENDOR_DIMENSION_SQL,
    "code_dimensions": CODE_DIMENSIONS_SQL,
    "turnover_batch_enrich": TURNOVER_BATCH_ENRICH_SQL,
    "turnover_cube": TURNOVER_CUBE_SQL,
    "monthly_category_turnover": MONTHLY_CATEGORY_TURNOVER_SQL,
    "daily_turnover_series": DAILY_TURNOVER_SERIES_SQL,
    "time_range_totals": TIME_RANGE_TOTALS_SQL,
    "net_turnover_by_category": NET_TURNOVER_BY_CATEGORY_SQL,
    "top_customers_by_sales": TOP_CUSTOMERS_BY_SALES_SQL,
    "salesperson_customer_flows": SALESPERSON_CUSTOMER_FLOWS_SQL,
    "document_totals": DOCUMENT_TOTALS_SQL,
    "distinct_customers_exact": DISTINCT_CUSTOMERS_EXACT_SQL,
    "location_quantity_movement": LOCATION_QUANTITY_MOVEMENT_SQL,
}

# --- topic audits -----------------------------------------------------------------------------

_BOTH_TOPICS = "(SELECT * FROM ledger_topic UNION ALL SELECT * FROM master_topics)"
_LEDGER = "erpcdc.ERPDB.dbo.KESTREL_TRADING_Value_Entry"

TOPIC_OFFSET_AUDIT_SQL = f"""
WITH m AS (
  SELECT topic, "partition", "offset", min("timestamp") AS ts, max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS tomb
  FROM {_BOTH_TOPICS} GROUP BY 1, 2, 3)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing, min(ts) AS first_time, max(ts) AS last_time,
       CAST(sum(tomb) AS BIGINT) AS tombstones
FROM m GROUP BY 1, 2"""

CHANGE_LOG_QUARANTINE_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM {_BOTH_TOPICS}),
j AS (SELECT *, try(decode(value)) AS txt FROM m),
k AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS doc FROM j),
r AS (
  SELECT topic, "partition", "offset",
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN doc IS NULL THEN 'unparsable'
         WHEN json_type(doc, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
         WHEN json_type(doc, '$.payload.after') IS DISTINCT FROM 'OBJECT'
          AND json_type(doc, '$.payload.before') IS DISTINCT FROM 'OBJECT' THEN 'no_image'
         WHEN topic = '{_LEDGER}' AND TRY_CAST(json_extract_string(
              CASE WHEN json_type(doc, '$.payload.after') = 'OBJECT' THEN json_extract(doc, '$.payload.after')
                   ELSE json_extract(doc, '$.payload.before') END, '$."Posting Date"') AS BIGINT) IS NULL THEN 'no_time'
    END AS reason
  FROM k)
SELECT * FROM r WHERE reason IS NOT NULL"""

TOPIC_EXPORT_DEDUP_SQL = f"""
WITH m AS (
  SELECT topic, "partition", "offset", count(*) AS copies, any_value(key) AS key, any_value(value) AS value
  FROM {_BOTH_TOPICS} GROUP BY 1, 2, 3)
SELECT topic, "partition", "offset", copies,
  CASE WHEN value IS NOT NULL THEN
    (SELECT min(o."offset") FROM m o WHERE o.topic = m.topic AND o."partition" = m."partition"
       AND o.key = m.key AND o.value = m.value AND o."offset" < m."offset") END AS replay_of
FROM m"""

CDC_TOPIC_ROUTING_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM {_BOTH_TOPICS}),
j AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS doc FROM m),
s AS (SELECT *, json_extract_string(doc, '$.payload.source.db') AS db, json_extract_string(doc, '$.payload.source.schema') AS sch,
             json_extract_string(doc, '$.payload.source.table') AS tbl FROM j)
SELECT topic, "partition", "offset",
  CASE WHEN tbl IS NOT NULL THEN regexp_replace(concat_ws('.', 'erpcdc', db, sch, tbl), '[ $]', '_', 'g') ELSE topic END AS routed_topic
FROM s
WHERE CASE WHEN tbl IS NOT NULL
  THEN regexp_full_match(concat_ws('.', sch, tbl),
       'dbo\\.KESTREL TRADING\\$(Item|Item Category|Product Group|Customer|Vendor|Salesperson_Purchaser|Location|Value Entry)')
  ELSE (suffix(topic, 'Item') OR suffix(topic, 'Item_Category') OR suffix(topic, 'Product_Group') OR suffix(topic, 'Customer')
        OR suffix(topic, 'Vendor') OR suffix(topic, 'Salesperson_Purchaser') OR suffix(topic, 'Location')
        OR suffix(topic, 'Value_Entry')) END"""

LATE_POSTING_REPORT_SQL = "WITH " + LEDGER_MESSAGES_CTE + """
SELECT CAST(date_trunc('month', timezone('UTC', make_timestamptz(posting_date * 1000))) AS DATE) AS posting_month,
       count(*) AS events,
       count(*) FILTER (WHERE lag > 30) AS late_events,
       count(*) FILTER (WHERE lag < 0) AS ahead_events,
       max(lag) AS max_lag_days
FROM (SELECT posting_date,
        CAST(floor((epoch_us(message_time) - posting_date * 1000) / 86400000000.0) AS BIGINT) AS lag
      FROM ledger_messages WHERE posting_date IS NOT NULL) t
GROUP BY 1"""

DOCUMENT_TYPE_SUMMARY_SQL = "WITH " + TRANSACTIONS_CTE + """,
typed AS (SELECT m.document_type, t.* FROM transactions t JOIN ledger_messages m USING (topic, "partition", "offset"))
SELECT document_type,
  CASE document_type WHEN 2 THEN 'SALE' WHEN 4 THEN 'SALE_RETURN' WHEN 6 THEN 'PURCHASE'
       WHEN 8 THEN 'PURCHASE_RETURN' ELSE 'OTHER' END AS transaction_type,
  count(*) AS messages, sum(sales_turnover) AS sales_turnover, sum(purchase_turnover) AS purchase_turnover,
  sum(quantity) AS quantity
FROM typed GROUP BY 1"""

UNMATCHED_DIMENSION_KEYS_SQL = "WITH " + TRANSACTIONS_CTE + "," + DIMENSIONS_CTE + """,
facts AS (
  SELECT t.*, i.key AS mi, i.label_2 AS cat, i.label_3 AS grp
  FROM transactions t LEFT JOIN (SELECT * FROM dim_state WHERE dimension = 'item') i ON t.item_no = i.key),
pairs AS (
  SELECT 'item' AS dimension, item_no AS fact_key FROM facts
  UNION ALL SELECT 'customer', customer_no FROM facts WHERE customer_no IS DISTINCT FROM 'OTHER'
  UNION ALL SELECT 'vendor', vendor_no FROM facts WHERE vendor_no IS DISTINCT FROM 'OTHER'
  UNION ALL SELECT 'salesperson', salesperson_code FROM facts WHERE salesperson_code IS DISTINCT FROM 'OTHER'
  UNION ALL SELECT 'location', location_code FROM facts
  UNION ALL SELECT 'category', cat FROM facts WHERE mi IS NOT NULL
  UNION ALL SELECT 'group', grp FROM facts WHERE mi IS NOT NULL)
SELECT p.dimension, p.fact_key, count(*) AS events
FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM dim_state d WHERE d.dimension = p.dimension AND d.key = p.fact_key)
GROUP BY 1, 2"""

_WS = "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

DIMENSION_LABEL_QUALITY_SQL = "WITH " + DIMENSIONS_CTE + f""",
attrs AS (
  SELECT dimension, 'Description' AS attribute, raw_1 AS raw FROM latest WHERE dimension = 'item'
  UNION ALL SELECT dimension, 'Item Category Code', raw_2 FROM latest WHERE dimension = 'item'
  UNION ALL SELECT dimension, 'Product Group Code', raw_3 FROM latest WHERE dimension = 'item'
  UNION ALL SELECT dimension, 'Name', raw_1 FROM latest WHERE dimension = 'customer'
  UNION ALL SELECT dimension, 'City', raw_2 FROM latest WHERE dimension = 'customer'
  UNION ALL SELECT dimension, 'Country_Region Code', raw_3 FROM latest WHERE dimension = 'customer'
  UNION ALL SELECT dimension, 'Name', raw_1 FROM latest WHERE dimension IN ('vendor', 'salesperson', 'location')
  UNION ALL SELECT dimension, 'Description', raw_1 FROM latest WHERE dimension IN ('category', 'group'))
SELECT dimension, attribute, count(*) AS keys,
  count(*) FILTER (WHERE {clean('raw')} = 'UNKNOWN') AS unknown,
  count(*) FILTER (WHERE raw IS NOT NULL AND (regexp_matches(raw, '^{_WS}') OR regexp_matches(raw, '{_WS}$'))) AS padded
FROM attrs GROUP BY 1, 2"""

LIVE_DIMENSION_KEYS_SQL = "WITH " + DIMENSIONS_CTE + """
SELECT dimension, key, label_1, label_2, label_3, last_partition, last_offset FROM dim_state WHERE NOT deleted"""

DIMENSION_MERGE_INCREMENTAL_SQL = "WITH " + DIMENSIONS_CTE + "\nSELECT * FROM dim_state"

# --- serving -----------------------------------------------------------------------------------

_SALES_LINES = "transaction_type IN ('SALE', 'SALE_RETURN') AND customer_no IS NOT NULL"

CATEGORY_HIERARCHY_TOTALS_SQL = "WITH " + CUBE_CTE + """,
nodes AS (
  SELECT CAST(3 - grouping(item_category_name) - grouping(item_group_name) - grouping(item_no) AS INTEGER) AS level,
         item_category_name, item_group_name, item_no, sum(total_sales_turnover) AS sales
  FROM cube WHERE transaction_type = 'SALE'
  GROUP BY ROLLUP (item_category_name, item_group_name, item_no))
SELECT c.level, c.item_category_name, c.item_group_name, c.item_no, c.sales,
  CASE WHEN c.level > 0 AND p.sales <> 0 THEN c.sales / p.sales END AS share
FROM nodes c LEFT JOIN nodes p ON p.level = c.level - 1
  AND (c.level <= 1 OR c.item_category_name IS NOT DISTINCT FROM p.item_category_name)
  AND (c.level <= 2 OR c.item_group_name IS NOT DISTINCT FROM p.item_group_name)"""

ROLE_FILTERED_TOTALS_SQL = "WITH " + CUBE_CTE + """,
rules AS (SELECT role_name, dimension, allowed_value,
                 CASE WHEN group_key IS NOT NULL THEN 'k:' || group_key ELSE 'd:' || dimension END AS gid
          FROM access_rules),
roles AS (SELECT role_name, count(DISTINCT gid) AS groups FROM rules GROUP BY 1),
numbered AS (SELECT row_number() OVER () AS rid, * FROM cube),
hits AS (
  SELECT n.rid, r.role_name, count(DISTINCT r.gid) AS hit
  FROM numbered n JOIN rules r ON r.allowed_value = CASE r.dimension
      WHEN 'item_no' THEN n.item_no WHEN 'item_name' THEN n.item_name
      WHEN 'item_category_code_from_item' THEN n.item_category_code_from_item
      WHEN 'item_category_name' THEN n.item_category_name
      WHEN 'item_group_code_from_item' THEN n.item_group_code_from_item WHEN 'item_group_name' THEN n.item_group_name
      WHEN 'customer_no' THEN n.customer_no WHEN 'customer_name' THEN n.customer_name
      WHEN 'customer_city' THEN n.customer_city WHEN 'customer_country' THEN n.customer_country
      WHEN 'vendor_no' THEN n.vendor_no WHEN 'vendor_name' THEN n.vendor_name
      WHEN 'salesperson_code' THEN n.salesperson_code WHEN 'salesperson_name' THEN n.salesperson_name
      WHEN 'location_code' THEN n.location_code WHEN 'location_name' THEN n.location_name
      WHEN 'document_no' THEN n.document_no WHEN 'transaction_type' THEN n.transaction_type END
  GROUP BY 1, 2)
SELECT h.role_name, n.transaction_type, sum(n.total_sales_turnover) AS sales,
       sum(n.total_purchase_turnover) AS purchases, CAST(sum(n.transaction_count) AS BIGINT) AS events
FROM hits h JOIN roles USING (role_name) JOIN numbered n USING (rid)
WHERE h.hit = roles.groups
GROUP BY 1, 2"""

THRESHOLD_ALERT_SQL = "WITH " + CUBE_CTE + f"""
SELECT month, customer_no, gross, returns, returns / gross AS rate FROM (
  SELECT {_MONTH} AS month, customer_no,
    sum(CASE WHEN transaction_type = 'SALE' THEN total_sales_turnover END) AS gross,
    -sum(CASE WHEN transaction_type = 'SALE_RETURN' THEN total_sales_turnover END) AS returns
  FROM cube WHERE customer_no IS NOT NULL GROUP BY 1, 2) s
WHERE gross > 0 AND returns / gross > 0.25"""

RETURN_RATE_BY_ITEM_SQL = "WITH " + CUBE_CTE + """
SELECT item_no, gross, returns, returned_qty, returns / gross AS rate FROM (
  SELECT item_no,
    sum(CASE WHEN transaction_type = 'SALE' THEN total_sales_turnover END) AS gross,
    -sum(CASE WHEN transaction_type = 'SALE_RETURN' THEN total_sales_turnover END) AS returns,
    sum(CASE WHEN transaction_type = 'SALE_RETURN' THEN total_quantity END) AS returned_qty
  FROM cube WHERE item_no IS NOT NULL GROUP BY 1) s
WHERE gross > 0"""

SALESPERSON_PERFORMANCE_SQL = "WITH " + CUBE_CTE + f"""
SELECT {_MONTH} AS month, salesperson_code, max(salesperson_name) AS salesperson_name,
  sum(total_sales_turnover) AS net_sales,
  -sum(CASE WHEN transaction_type = 'SALE_RETURN' THEN total_sales_turnover END) AS returns,
  count(DISTINCT customer_no) AS customers, count(DISTINCT document_no) AS documents
FROM cube WHERE transaction_type IN ('SALE', 'SALE_RETURN') GROUP BY 1, 2"""

CUSTOMER_COUNTRY_SALES_SQL = "WITH " + CUBE_CTE + f"""
SELECT CAST(year(timezone('UTC', __time)) AS INTEGER) AS year, customer_country,
  sum(total_sales_turnover) AS net_sales, count(DISTINCT customer_no) AS customers,
  CAST(sum(transaction_count) AS BIGINT) AS events
FROM cube WHERE {_SALES_LINES} GROUP BY 1, 2"""

VENDOR_PURCHASE_SUMMARY_SQL = "WITH " + CUBE_CTE + f"""
SELECT {_MONTH} AS month, vendor_no, max(vendor_name) AS vendor_name,
  sum(total_purchase_turnover) AS net_purchases,
  -sum(CASE WHEN transaction_type = 'PURCHASE_RETURN' THEN total_purchase_turnover END) AS purchase_returns,
  sum(total_quantity) AS quantity
FROM cube WHERE transaction_type IN ('PURCHASE', 'PURCHASE_RETURN') GROUP BY 1, 2"""

MONTH_OVER_MONTH_SALES_SQL = "WITH " + CUBE_CTE + f""",
s AS (SELECT location_code, {_MONTH} AS month, sum(total_sales_turnover) AS sales FROM cube GROUP BY 1, 2)
SELECT a.location_code, a.month, a.sales, b.sales AS prev_sales, a.sales - b.sales AS change
FROM s a LEFT JOIN s b ON a.location_code IS NOT DISTINCT FROM b.location_code AND b.month = a.month - INTERVAL 1 MONTH"""

YEAR_OVER_YEAR_SALES_SQL = "WITH " + CUBE_CTE + f""",
s AS (SELECT {_MONTH} AS month, item_category_name, sum(total_sales_turnover) AS sales FROM cube GROUP BY 1, 2)
SELECT a.month, a.item_category_name, a.sales, b.sales AS prev_year_sales,
  CASE WHEN a.sales IS NOT NULL AND b.sales <> 0 THEN a.sales / b.sales - 1 END AS growth
FROM s a LEFT JOIN s b ON a.item_category_name IS NOT DISTINCT FROM b.item_category_name
  AND b.month = a.month - INTERVAL 12 MONTH"""

ROLLING_SALES_30D_SQL = "WITH " + CUBE_CTE + """,
d AS (SELECT day, sum(total_sales_turnover) AS sales FROM cube GROUP BY 1)
SELECT a.day, a.sales, (SELECT sum(b.sales) FROM d b WHERE b.day BETWEEN a.day - 29 AND a.day) AS rolling_30d FROM d a"""

LOCATION_MONTH_PIVOT_SQL = "WITH " + CUBE_CTE + """
SELECT location_name, """ + ", ".join(
    f"sum(total_sales_turnover) FILTER (WHERE month(day) = {m}) AS m{m:02d}" for m in range(1, 13)
) + """
FROM cube WHERE __time >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND __time < TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY 1"""

DRILL_BY_SALESPERSON_SQL = "WITH " + CUBE_CTE + """
SELECT salesperson_code, salesperson_name, sum(total_sales_turnover) AS sales, CAST(sum(transaction_count) AS BIGINT) AS events
FROM cube WHERE transaction_type = 'SALE' AND customer_country = 'FR'
  AND __time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND __time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY 1, 2"""

DASHBOARD_FILTERED_TOTALS_SQL = "WITH " + CUBE_CTE + """
SELECT customer_country, sum(total_sales_turnover) AS sales, CAST(sum(transaction_count) AS BIGINT) AS events
FROM cube WHERE location_code IN ('WH-MAIN', 'SHOP-1') AND transaction_type = 'SALE'
  AND contains(item_name, 'steel') AND customer_name <> 'O''Neil & Sons'
GROUP BY 1"""

LOOKUP_RELABEL_SQL = "WITH " + CUBE_CTE + """,
lk AS (SELECT lookup_key, max(lookup_value) AS v FROM label_lookups WHERE lookup_name = 'location_region' GROUP BY 1)
SELECT coalesce(lk.v, 'Unmapped') AS region, transaction_type, sum(total_sales_turnover) AS sales,
       sum(total_purchase_turnover) AS purchases, CAST(sum(transaction_count) AS BIGINT) AS events
FROM cube LEFT JOIN lk ON cube.location_code = lk.lookup_key GROUP BY 1, 2"""

TOP_ITEMS_PER_CATEGORY_SQL = "WITH " + CUBE_CTE + """
SELECT item_category_name, CAST(rank_no AS INTEGER) AS rank_no, item_no, net_sales FROM (
  SELECT item_category_name, item_no, net_sales,
         row_number() OVER (PARTITION BY item_category_name ORDER BY net_sales DESC, item_no) AS rank_no
  FROM (SELECT item_category_name, item_no, sum(total_sales_turnover) AS net_sales
        FROM cube WHERE item_no IS NOT NULL GROUP BY 1, 2 HAVING sum(total_sales_turnover) IS NOT NULL) s) r
WHERE rank_no <= 5"""

SALES_AMOUNT_HISTOGRAM_SQL = "WITH " + EVENTS_CTE + """
SELECT bucket, CASE WHEN bucket = 0 THEN NULL ELSE (bucket - 1) * 100.0 END AS lo,
       CASE WHEN bucket = 51 THEN NULL ELSE bucket * 100.0 END AS hi, count(*) AS events
FROM (SELECT CAST(CASE WHEN sales_turnover < 0 THEN 0 WHEN sales_turnover >= 5000 THEN 51
                       ELSE floor(sales_turnover / 100) + 1 END AS INTEGER) AS bucket
      FROM enriched WHERE transaction_type = 'SALE' AND sales_turnover IS NOT NULL) b
GROUP BY 1"""

_DETAIL_ORDER = (
    "__time, document_no, customer_no, vendor_no, salesperson_code, location_code, transaction_type, item_no, "
    "item_name, item_category_code_from_item, item_category_name, item_group_code_from_item, item_group_name, "
    "customer_name, customer_city, customer_country, vendor_name, salesperson_name, location_name"
)

DRILL_TO_DETAIL_SQL = "WITH " + CUBE_CTE + f"""
SELECT __time, item_no, customer_no, vendor_no, salesperson_code, location_code, document_no, transaction_type,
       total_sales_turnover, total_purchase_turnover, total_quantity, transaction_count, CAST(row_no AS INTEGER) AS row_no
FROM (SELECT *, row_number() OVER (ORDER BY {", ".join(c.strip() + " ASC NULLS FIRST" for c in _DETAIL_ORDER.split(","))}) AS row_no
      FROM cube WHERE item_no = 'IT0000000'
        AND __time >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND __time < TIMESTAMPTZ '2026-05-01 00:00:00+00') s
WHERE row_no BETWEEN 101 AND 200"""

CDC_DIFF_CAPTURE_SQL = """
WITH o AS (SELECT * FROM ledger_extract WHERE extract_no = 1), n AS (SELECT * FROM ledger_extract WHERE extract_no = 2),
j AS (SELECT coalesce(o.entry_no, n.entry_no) AS entry_no, o.entry_no AS oe, n.entry_no AS ne,
        o.row_version AS before_row_version, n.row_version AS after_row_version,
        list_filter([
          CASE WHEN o.cost_amount IS DISTINCT FROM n.cost_amount THEN 'cost_amount' END,
          CASE WHEN o.document_no IS DISTINCT FROM n.document_no THEN 'document_no' END,
          CASE WHEN o.document_type IS DISTINCT FROM n.document_type THEN 'document_type' END,
          CASE WHEN o.item_no IS DISTINCT FROM n.item_no THEN 'item_no' END,
          CASE WHEN o.location_code IS DISTINCT FROM n.location_code THEN 'location_code' END,
          CASE WHEN o.posting_date IS DISTINCT FROM n.posting_date THEN 'posting_date' END,
          CASE WHEN o.purchase_amount IS DISTINCT FROM n.purchase_amount THEN 'purchase_amount' END,
          CASE WHEN o.quantity IS DISTINCT FROM n.quantity THEN 'quantity' END,
          CASE WHEN o.sales_amount IS DISTINCT FROM n.sales_amount THEN 'sales_amount' END,
          CASE WHEN o.salesperson_code IS DISTINCT FROM n.salesperson_code THEN 'salesperson_code' END,
          CASE WHEN o.source_no IS DISTINCT FROM n.source_no THEN 'source_no' END], lambda x: x IS NOT NULL) AS diffs
      FROM o FULL OUTER JOIN n ON o.entry_no = n.entry_no)
SELECT entry_no, CASE WHEN oe IS NULL THEN 'c' WHEN ne IS NULL THEN 'd' ELSE 'u' END AS op,
       before_row_version, after_row_version, CASE WHEN oe IS NOT NULL AND ne IS NOT NULL THEN diffs END AS changed_columns
FROM j WHERE oe IS NULL OR ne IS NULL OR len(diffs) > 0"""

CDC_SNAPSHOT_CAPTURE_SQL = """
SELECT 'erpcdc.ERPDB.dbo.KESTREL_TRADING_Value_Entry' AS topic, entry_no, 'r' AS op,
  CAST(epoch_ms(posting_date) AS BIGINT) AS posting_date, document_type, item_no, source_no,
  CAST(sales_amount AS DOUBLE) AS sales_amount, CAST(cost_amount AS DOUBLE) AS cost_amount,
  CAST(purchase_amount AS DOUBLE) AS purchase_amount, CAST(quantity AS DOUBLE) AS quantity,
  salesperson_code, location_code, document_no
FROM ledger_extract WHERE extract_no = 1"""

INVENTORY_POSITION_SQL = "WITH " + CUBE_CTE + """
SELECT location_code, item_no, day, net_quantity,
       sum(net_quantity) OVER (PARTITION BY location_code, item_no ORDER BY day) AS position, events
FROM (SELECT location_code, item_no, day, sum(total_quantity) AS net_quantity,
             CAST(sum(transaction_count) AS BIGINT) AS events FROM cube GROUP BY 1, 2, 3) d"""

CREDIT_MEMO_SIGN_AUDIT_SQL = "WITH " + LEDGER_MESSAGES_CTE + """
SELECT CAST(date_trunc('month', timezone('UTC', make_timestamptz(posting_date * 1000))) AS DATE) AS posting_month,
       document_type,
       count(*) FILTER (WHERE amount > 0) AS positive, count(*) FILTER (WHERE amount < 0) AS negative,
       count(*) FILTER (WHERE amount = 0) AS zero, count(*) FILTER (WHERE amount IS NULL) AS missing
FROM (SELECT posting_date, document_type,
             CASE WHEN document_type = 4 THEN sales_amount ELSE coalesce(purchase_amount, cost_amount) END AS amount
      FROM ledger_messages WHERE document_type IN (4, 8)) m
GROUP BY 1, 2"""

ORACLES.update(
    {
        "inventory_position": INVENTORY_POSITION_SQL,
        "credit_memo_sign_audit": CREDIT_MEMO_SIGN_AUDIT_SQL,
        "category_hierarchy_totals": CATEGORY_HIERARCHY_TOTALS_SQL,
        "role_filtered_totals": ROLE_FILTERED_TOTALS_SQL,
        "threshold_alert": THRESHOLD_ALERT_SQL,
        "return_rate_by_item": RETURN_RATE_BY_ITEM_SQL,
        "salesperson_performance": SALESPERSON_PERFORMANCE_SQL,
        "customer_country_sales": CUSTOMER_COUNTRY_SALES_SQL,
        "vendor_purchase_summary": VENDOR_PURCHASE_SUMMARY_SQL,
        "month_over_month_sales": MONTH_OVER_MONTH_SALES_SQL,
        "year_over_year_sales": YEAR_OVER_YEAR_SALES_SQL,
        "rolling_sales_30d": ROLLING_SALES_30D_SQL,
        "location_month_pivot": LOCATION_MONTH_PIVOT_SQL,
        "drill_by_salesperson": DRILL_BY_SALESPERSON_SQL,
        "dashboard_filtered_totals": DASHBOARD_FILTERED_TOTALS_SQL,
        "lookup_relabel": LOOKUP_RELABEL_SQL,
        "top_items_per_category": TOP_ITEMS_PER_CATEGORY_SQL,
        "sales_amount_histogram": SALES_AMOUNT_HISTOGRAM_SQL,
        "drill_to_detail": DRILL_TO_DETAIL_SQL,
    }
)
