"""DuckDB SQL queries for the expected state of the order table after each write operation."""

from lakeflux.plans.common_sql import (
    AMOUNT,
    FIELDS,
    IS_LATEST_IN_SINGLE_BATCH,
    ORDER_TIME,
    VERSIONS_CTES,
)

_NORMALIZED_FIELDS = (
    "orderid, customer_id, ts, order_value, nullif(priority, '') AS priority"
)

_PER_PARTITION_CTE = """
    per_partition AS (
        SELECT * FROM (SELECT * REPLACE (nullif(priority, '') AS priority) FROM versions)
        QUALIFY row_number() OVER (PARTITION BY orderid, priority ORDER BY batch_no DESC, ts DESC, change_id DESC) = 1
    )
"""

DEDUPLICATED_BATCHES = f"WITH {VERSIONS_CTES} SELECT batch_no, {FIELDS}, change_id FROM winners WHERE batch_no > 0"

ORDERS_FROM_LAST_BATCH = f"""
    WITH {VERSIONS_CTES}
    SELECT {FIELDS}, change_id FROM winners QUALIFY batch_no = max(batch_no) OVER (PARTITION BY orderid)
"""

LATEST_ORDERS_BY_EVENT_TIME = f"""
    WITH {VERSIONS_CTES}
    SELECT {FIELDS}, change_id FROM winners
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY ts DESC, batch_no DESC) = 1
"""

ORDERS_PER_PARTITION = f"WITH {VERSIONS_CTES}, {_PER_PARTITION_CTE} SELECT {FIELDS}, change_id FROM per_partition"

ORDERS_WITH_PARTITION_MOVES = f"""
    WITH {VERSIONS_CTES},
    steps AS (
        SELECT *, folder <> lag(folder) OVER (PARTITION BY orderid ORDER BY batch_no) AS moved
        FROM (SELECT *, coalesce(priority, '') AS folder FROM winners)
    )
    SELECT {_NORMALIZED_FIELDS}, change_id, CAST(count(*) FILTER (moved) OVER (PARTITION BY orderid) AS INTEGER) AS moves
    FROM steps QUALIFY batch_no = max(batch_no) OVER (PARTITION BY orderid)
"""

STRICT_BATCH_LOG = f"""
    WITH {VERSIONS_CTES},
    batches AS (
        SELECT batch_no, count(*) AS batch_rows, count(*) - count(orderid) AS null_keys
        FROM order_changes GROUP BY batch_no
    ),
    applied AS (
        SELECT batch_no, orderid, [{FIELDS}] AS fields,
               lag([{FIELDS}]) OVER (PARTITION BY orderid ORDER BY batch_no) AS earlier
        FROM winners WHERE batch_no NOT IN (SELECT batch_no FROM batches WHERE null_keys > 0)
    )
    SELECT batches.batch_no, CASE WHEN null_keys > 0 THEN 'refused' ELSE 'applied' END AS outcome,
           batch_rows, null_keys,
           count(orderid) - count(earlier) AS inserted,
           count(earlier) FILTER (earlier IS DISTINCT FROM fields) AS updated,
           count(earlier) FILTER (earlier IS NOT DISTINCT FROM fields) AS unchanged,
           (SELECT count(DISTINCT orderid) FROM applied e WHERE e.batch_no <= batches.batch_no) AS table_rows
    FROM batches LEFT JOIN applied ON applied.batch_no = batches.batch_no
    GROUP BY batches.batch_no, batch_rows, null_keys
"""

TYPED_ORDERS = f"""
    WITH {VERSIONS_CTES},
    fitting AS (
        SELECT * REPLACE ({ORDER_TIME} AS ts, {AMOUNT} AS order_value) FROM versions
        WHERE batch_no = 0
           OR (ts IS NULL OR {ORDER_TIME} IS NOT NULL) AND (order_value IS NULL OR {AMOUNT} IS NOT NULL)
    )
    SELECT {FIELDS} FROM fitting QUALIFY {IS_LATEST_IN_SINGLE_BATCH}
"""

ORDERS_AFTER_ONE_BATCH = f"WITH {VERSIONS_CTES} SELECT {_NORMALIZED_FIELDS}, change_id FROM versions QUALIFY {IS_LATEST_IN_SINGLE_BATCH}"

ORDERS_AFTER_CUSTOM_MERGE = f"""
    WITH {VERSIONS_CTES},
    kept AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY batch_no, change_id) = 1)
    SELECT offer.change_id, orderid, offer.change_id IS NOT DISTINCT FROM kept.change_id AS inserted,
           kept.customer_id, kept.ts, kept.order_value, kept.priority
    FROM order_changes offer JOIN kept USING (orderid)
"""

ALL_VERSIONS = f"WITH {VERSIONS_CTES} SELECT {FIELDS}, change_id FROM versions"

ORDERS_AFTER_DELETES = f"SELECT {_NORMALIZED_FIELDS} FROM stored_orders ANTI JOIN order_deletes USING (orderid)"

RELOADED_ORDERS = f"WITH {VERSIONS_CTES} SELECT {_NORMALIZED_FIELDS} FROM versions WHERE batch_no > 0 QUALIFY {IS_LATEST_IN_SINGLE_BATCH}"

PARTITION_TOTALS = f"""
    WITH {VERSIONS_CTES}
    SELECT nullif(priority, '') AS priority, count(*) AS order_count, count(change_id) AS changed,
           nullif(max(batch_no), 0) AS last_batch
    FROM (SELECT * FROM versions QUALIFY {IS_LATEST_IN_SINGLE_BATCH})
    GROUP BY 1
"""

CROSS_PARTITION_DUPLICATES = f"""
    WITH {VERSIONS_CTES}, {_PER_PARTITION_CTE}
    SELECT orderid, priority, batch_no, CAST(count(*) OVER (PARTITION BY orderid) AS INTEGER) AS copies,
           row_number() OVER (PARTITION BY orderid ORDER BY batch_no DESC, ts DESC, change_id DESC) = 1 AS newest
    FROM per_partition QUALIFY copies > 1
"""
