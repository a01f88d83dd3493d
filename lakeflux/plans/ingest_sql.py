"""DuckDB reference queries for the order ingest jobs."""

from lakeflux.plans.common_sql import (
    AMOUNT,
    FIELDS,
    IS_TEXT,
    LANDING_CTES,
    IS_LATEST_RECORD,
    YEAR_AND_MONTH,
)

INGESTED_ORDERS = f"WITH {LANDING_CTES} SELECT {FIELDS} FROM records WHERE on_time QUALIFY {IS_LATEST_RECORD}"

ORDERS_AFTER_RESTART = f"""
    WITH {LANDING_CTES}
    SELECT {FIELDS}, CASE WHEN run_no = 1 THEN 1 ELSE run_no + 1 END AS run_no
    FROM records WHERE on_time QUALIFY {IS_LATEST_RECORD}
"""

RUN_LOG = f"""
    WITH {LANDING_CTES},
    runs AS (SELECT run_no FROM files UNION SELECT coalesce(max(run_no), 0) + 1 FROM files),
    counted AS (
        SELECT run_no,
               (SELECT count(*) FROM files WHERE on_time AND run_no = runs.run_no) AS files_read,
               (SELECT count(*) FROM records WHERE on_time AND run_no = runs.run_no) AS records,
               (SELECT count(DISTINCT orderid) FROM records WHERE on_time AND run_no = runs.run_no) AS written,
               (SELECT count(DISTINCT orderid) FROM records WHERE on_time AND run_no < runs.run_no) AS rows_before,
               (SELECT count(DISTINCT orderid) FROM records WHERE on_time AND run_no <= runs.run_no) AS table_rows,
               (SELECT max(last_modified) FROM files WHERE run_no <= runs.run_no) AS checkpoint
        FROM runs
    )
    SELECT run_no, files_read, records, table_rows - rows_before AS inserted,
           written - (table_rows - rows_before) AS updated, table_rows, checkpoint,
           CASE WHEN files_read = 0 THEN 'idle' WHEN records = 0 THEN 'empty' ELSE 'written' END AS outcome
    FROM counted
"""

ORDERS_AFTER_BACKFILL = f"""
    WITH {LANDING_CTES}
    SELECT {FIELDS}, latest AS reloaded
    FROM records WHERE on_time OR latest
    QUALIFY row_number() OVER (
        PARTITION BY orderid ORDER BY latest DESC, last_modified DESC, object_key DESC, line_no DESC
    ) = 1
"""

ORDERS_BY_MONTH = f"""
    WITH {LANDING_CTES}
    SELECT year, month, {FIELDS}
    FROM (SELECT *, {YEAR_AND_MONTH} FROM records WHERE on_time)
    WHERE year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year, month, orderid
        ORDER BY delivery DESC, ts DESC, customer_id DESC, order_value DESC, priority DESC
    ) = 1
"""

DRIFTED_FIELDS = f"""
    WITH {LANDING_CTES}
    SELECT orderid, CASE WHEN json_type(object, '$.priority') {IS_TEXT} THEN priority END AS priority,
           CASE WHEN json_type(object, '$.channel') {IS_TEXT} THEN object ->> 'channel' END AS channel,
           CASE WHEN json_type(object, '$.note') {IS_TEXT} THEN object ->> 'note' END AS note,
           CASE WHEN json_type(object, '$.discount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(object ->> 'discount' AS DOUBLE) END AS discount,
           CASE WHEN json_type(object, '$.shipping.zone') {IS_TEXT}
                THEN object ->> '$.shipping.zone' END AS shipping_zone,
           CASE WHEN json_type(object, '$.shipping.express') = 'BOOLEAN'
                THEN TRY_CAST(object ->> '$.shipping.express' AS BOOLEAN) END AS shipping_express,
           CASE WHEN json_type(object, '$.basket') = 'ARRAY'
                THEN CAST(json_array_length(object, '$.basket') AS INTEGER) END AS basket_size
    FROM records WHERE on_time QUALIFY {IS_LATEST_RECORD}
"""

TOTALS_PER_SOURCE = f"""
    WITH {LANDING_CTES},
    sourced AS (SELECT *, split_part(object_key, '/', 1) AS source_folder FROM files WHERE contains(object_key, '/')),
    taken AS (
        SELECT source_folder, object_key, delivery, last_modified FROM sourced f
        WHERE NOT EXISTS (
            FROM sourced e
            WHERE e.source_folder = f.source_folder AND e.delivery < f.delivery AND e.last_modified >= f.last_modified
        )
    )
    SELECT source_folder, count(DISTINCT (object_key, delivery)) AS files_read, count(orderid) AS records,
           count(DISTINCT orderid) AS table_rows, max(taken.last_modified) AS checkpoint
    FROM taken LEFT JOIN records USING (object_key, delivery)
    GROUP BY source_folder
"""

DRAIN_LOG = f"""
    WITH {LANDING_CTES},
    queue AS (
        SELECT object_key, delivery, row_number() OVER (ORDER BY last_modified, object_key) AS place,
               (count(*) OVER () + 4) // 5 AS per_run
        FROM files WHERE latest
    ),
    taken AS (
        SELECT CAST((place - 1) // per_run + 1 AS INTEGER) AS run_no, place, object_key, orderid
        FROM queue LEFT JOIN records USING (object_key, delivery)
    )
    SELECT run_no, count(DISTINCT object_key) AS files_read, count(orderid) AS records,
           (SELECT count(DISTINCT orderid) FROM taken e WHERE e.run_no <= taken.run_no) AS table_rows,
           arg_max(object_key, place) AS last_file
    FROM taken GROUP BY run_no
"""

LATEST_ORDERS_BY_EVENT_TIME = f"""
    WITH {LANDING_CTES}
    SELECT orderid, customer_id, ts, order_value, nullif(priority, '') AS priority
    FROM records WHERE coalesce(last_modified >= checkpoint, true) AND first_of_its_time
    QUALIFY row_number() OVER (
        PARTITION BY orderid ORDER BY ts DESC, delivery DESC, last_modified DESC, object_key DESC, line_no DESC
    ) = 1
"""

LANDED_ORDERS_PER_MONTH = f"""
    WITH {LANDING_CTES}
    SELECT {YEAR_AND_MONTH}, count(*) AS total_orders, CAST(sum({AMOUNT}) AS BIGINT) AS total_value
    FROM (SELECT * FROM records WHERE latest QUALIFY {IS_LATEST_RECORD})
    GROUP BY ALL
"""

ORDERS_AFTER_DELETE_REQUESTS = f"""
    WITH {LANDING_CTES.replace("landing_files", "delete_files")}
    SELECT {FIELDS} FROM stored_orders WHERE orderid NOT IN (SELECT orderid FROM records WHERE on_time)
"""

ORDERS_PER_WRITE_METHOD = f"""
    WITH {LANDING_CTES}, loaded AS (SELECT * FROM records WHERE on_time)
    SELECT 'append' AS method, {FIELDS} FROM loaded
    UNION ALL
    SELECT 'insert_if_absent', {FIELDS} FROM loaded
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY last_modified, object_key, line_no) = 1
    UNION ALL
    SELECT 'overwrite', {FIELDS} FROM loaded WHERE run_no = (SELECT max(run_no) FROM loaded) QUALIFY {IS_LATEST_RECORD}
"""

BACKLOG_PER_EVENT = f"""
    WITH {LANDING_CTES},
    events AS (
        SELECT DISTINCT 2 * run_no - 1 AS event_no, 'landed' AS event, run_no - 1 AS runs_done, run_no AS pending,
               NULL AS taken FROM files
        UNION SELECT 2 * run_no, 'run', run_no, NULL, run_no FROM files
        UNION SELECT 2 * coalesce(max(run_no), 0) + 1, 'reset', 0, -1, NULL FROM files
        UNION SELECT 2 * coalesce(max(run_no), 0) + 2, 'run', -1, NULL, -1 FROM files
    ),
    batches AS (
        SELECT run_no, last_modified, object_key, strlen(body) AS bytes FROM files WHERE on_time
        UNION ALL SELECT -1, last_modified, object_key, strlen(body) FROM files WHERE latest
    ),
    positions AS (
        SELECT *, (
            SELECT max({{'time': last_modified, 'file': object_key}}) FROM batches
            WHERE run_no = runs_done OR run_no BETWEEN 1 AND runs_done
        ) AS newest
        FROM events
    )
    SELECT event_no, event, CASE WHEN newest IS NULL THEN 'new' ELSE 'ok' END AS state,
           newest.time AS watermark, newest.file AS last_file,
           (SELECT count(*) FROM batches WHERE run_no = pending) AS pending_files,
           (SELECT CAST(coalesce(sum(bytes), 0) AS BIGINT) FROM batches WHERE run_no = pending) AS pending_bytes,
           (SELECT count(*) FROM batches WHERE run_no = taken) AS files_read
    FROM positions
"""
