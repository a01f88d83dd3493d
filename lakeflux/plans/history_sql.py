"""DuckDB reference queries for the order history jobs."""

from lakeflux.plans.common_sql import (
    AMOUNT,
    FIELDS,
    ORDER_TIME,
    VERSIONS_CTES,
    YEAR_AND_MONTH,
)

_HISTORY_CTES = f"""
    {VERSIONS_CTES},
    written AS (
        SELECT {FIELDS}, batch_no AS commit_no, false AS tombstone
        FROM winners ANTI JOIN order_deletes USING (orderid, batch_no)
        UNION ALL BY NAME
        SELECT DISTINCT orderid, batch_no AS commit_no, true AS tombstone FROM order_deletes WHERE orderid IS NOT NULL
    ),
    history AS (
        SELECT *, CAST(row_number() OVER newest_first AS INTEGER) AS version_no,
               lag(commit_no) OVER newest_first AS next_commit
        FROM written WINDOW newest_first AS (PARTITION BY orderid ORDER BY commit_no DESC)
    )
"""

CURRENT_ORDERS = f"WITH {_HISTORY_CTES} SELECT {FIELDS}, commit_no FROM history WHERE version_no = 1 AND NOT tombstone"

CURRENT_ORDERS_BY_TIME = f"""
    WITH {_HISTORY_CTES}
    SELECT {FIELDS}, commit_no FROM history h
    WHERE NOT EXISTS (FROM history d WHERE d.orderid = h.orderid AND d.tombstone AND d.commit_no >= h.commit_no)
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY ts DESC, commit_no DESC) = 1
"""

ORDERS_AT_THIRD_COMMIT = f"""
    WITH {_HISTORY_CTES}
    SELECT {FIELDS}, commit_no FROM history WHERE commit_no <= 3 AND coalesce(next_commit > 3, true) AND NOT tombstone
"""

CHANGES_SINCE_SECOND_COMMIT = f"""
    WITH {_HISTORY_CTES},
    earlier AS (
        SELECT {FIELDS} FROM history WHERE commit_no <= 2 AND coalesce(next_commit > 2, true) AND NOT tombstone
    ),
    later AS (SELECT {FIELDS} FROM history WHERE version_no = 1 AND NOT tombstone)
    SELECT coalesce(e.orderid, l.orderid) AS orderid,
           CASE WHEN e.orderid IS NULL THEN 'insert'
                WHEN l.orderid IS NULL THEN 'delete' ELSE 'update' END AS change_type,
           e.customer_id AS old_customer_id, e.ts AS old_ts,
           e.order_value AS old_order_value, e.priority AS old_priority,
           l.customer_id AS new_customer_id, l.ts AS new_ts,
           l.order_value AS new_order_value, l.priority AS new_priority
    FROM earlier e FULL JOIN later l ON e.orderid = l.orderid
    WHERE e IS DISTINCT FROM l
"""

LATEST_THREE_VERSIONS = f"""
    WITH {_HISTORY_CTES} SELECT {FIELDS}, commit_no, version_no, tombstone FROM history WHERE version_no <= 3
"""

LAST_FIVE_COMMITS = f"""
    WITH {_HISTORY_CTES}
    SELECT {FIELDS}, commit_no, tombstone FROM history
    WHERE commit_no IN (SELECT DISTINCT commit_no FROM history ORDER BY commit_no DESC LIMIT 5)
       OR version_no = 1 AND NOT tombstone
"""

MONTHLY_ORDERS_PER_COMMIT = f"""
    WITH {_HISTORY_CTES}
    SELECT c.commit_no, {YEAR_AND_MONTH}, count(*) AS total_orders, CAST(sum({AMOUNT}) AS BIGINT) AS total_value
    FROM (SELECT DISTINCT commit_no FROM history) c
    JOIN history h ON h.commit_no <= c.commit_no AND coalesce(h.next_commit > c.commit_no, true)
    WHERE NOT tombstone
    GROUP BY ALL
"""

ORDER_PERIODS = f"""
    WITH {VERSIONS_CTES},
    timed AS (
        SELECT orderid, {ORDER_TIME} AS valid_from, customer_id, order_value, priority
        FROM versions WHERE valid_from IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY orderid, valid_from ORDER BY batch_no DESC, change_id DESC) = 1
    ),
    opening AS (
        SELECT * FROM timed
        QUALIFY [customer_id, order_value, priority]
            IS DISTINCT FROM lag([customer_id, order_value, priority]) OVER (PARTITION BY orderid ORDER BY valid_from)
    )
    SELECT orderid, valid_from, lead(valid_from) OVER (PARTITION BY orderid ORDER BY valid_from) AS valid_to,
           customer_id, order_value, priority
    FROM opening
"""
