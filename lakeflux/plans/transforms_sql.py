"""DuckDB reference queries for the batch preview and the default SQL transforms."""

from lakeflux.plans.common_sql import (
    AMOUNT,
    FIELDS,
    IS_TEXT,
    LANDING_CTES,
    IS_LATEST_RECORD,
    IS_LATEST_IN_SINGLE_BATCH,
    ORDER_TIME,
    VERSIONS_CTES,
)

FIRST_ROWS_PER_BATCH = f"""
    SELECT batch_no, CAST(row_number() OVER (PARTITION BY batch_no ORDER BY change_id) AS INTEGER) AS row_no,
           change_id, {FIELDS}
    FROM order_changes QUALIFY row_no <= 20
"""

TYPED_CHANGES = f"""
    SELECT change_id, orderid, customer_id, priority, {ORDER_TIME} AS order_time, {AMOUNT} AS amount
    FROM order_changes WHERE orderid IS NOT NULL
"""

LATEST_CUSTOMER_ACTIVITY = f"""
    SELECT customer_id, batch_no, count(*) AS changes, count(DISTINCT orderid) AS order_count,
           CAST(sum({AMOUNT}) AS BIGINT) AS total_value, max(ts) AS last_ts
    FROM order_changes WHERE customer_id IS NOT NULL
    GROUP BY customer_id, batch_no
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY customer_id)
"""

ORDERS_AFTER_PARTIAL_UPDATES = f"""
    WITH {VERSIONS_CTES}
    SELECT orderid, coalesce(kept.customer_id, earlier.customer_id) AS customer_id, kept.ts,
           coalesce(kept.order_value, earlier.order_value) AS order_value,
           coalesce(kept.priority, earlier.priority) AS priority, change_id
    FROM (SELECT * FROM versions QUALIFY {IS_LATEST_IN_SINGLE_BATCH}) kept LEFT JOIN stored_orders earlier USING (orderid)
"""

ORDER_LINES = f"""
    WITH {LANDING_CTES},
    baskets AS (
        SELECT orderid, customer_id, json_extract(object, '$.basket[*]') AS basket
        FROM records WHERE latest QUALIFY {IS_LATEST_RECORD}
    )
    SELECT orderid, CAST(item_no AS INTEGER) AS item_no,
           CASE WHEN json_type(item, '$.sku') {IS_TEXT} THEN item ->> 'sku' END AS sku,
           CASE WHEN json_type(item, '$.qty') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(item ->> 'qty' AS BIGINT) END AS qty,
           customer_id
    FROM (SELECT *, unnest(basket) AS item, generate_subscripts(basket, 1) AS item_no FROM baskets)
"""

ORDERS_WITH_VALUE_CHANGE = f"""
    WITH {VERSIONS_CTES}
    SELECT {FIELDS}, {AMOUNT} - lag({AMOUNT}) OVER (PARTITION BY orderid ORDER BY batch_no) AS value_change
    FROM winners QUALIFY batch_no = max(batch_no) OVER (PARTITION BY orderid)
"""
