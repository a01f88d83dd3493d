"""DuckDB reference queries for the jobs that read and audit the landing folder."""

from lakeflux.plans.common_sql import (
    AMOUNT,
    FIELDS,
    LANDING_CTES,
    IS_LATEST_RECORD,
    ORDER_TIME,
)

_RECORD_COUNT = "(SELECT count(*) FROM records r WHERE r.object_key = f.object_key AND r.delivery = f.delivery)"

SCANNED_LINES = f"""
    WITH {LANDING_CTES}
    SELECT object_key, {FIELDS}, CASE WHEN object IS NULL THEN line END AS corrupt_line FROM parsed WHERE latest
"""

FIELDS_PER_DELIVERY = f"""
    WITH {LANDING_CTES},
    objects AS (SELECT delivery, object FROM lines WHERE object IS NOT NULL),
    kinds AS (
        SELECT delivery, field.key AS field_name,
               CASE WHEN field.type NOT IN ('BIGINT', 'UBIGINT') THEN nullif(field.type, 'NULL')
                    WHEN TRY_CAST(field.value AS BIGINT) IS NULL THEN 'DOUBLE' ELSE 'BIGINT' END AS kind
        FROM objects, json_each(object) AS field
    )
    SELECT delivery, field_name,
           CASE WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
                WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(kind = 'ARRAY') THEN 'array'
                WHEN bool_and(kind = 'OBJECT') THEN 'struct' ELSE 'string' END AS inferred_type,
           count(kind) AS filled,
           (SELECT count(*) FROM objects WHERE delivery = kinds.delivery) - count(kind) AS unfilled,
           delivery = min(delivery) OVER (PARTITION BY field_name) AS is_new
    FROM kinds GROUP BY delivery, field_name
"""

FILES_READ = f"""
    WITH {LANDING_CTES}
    SELECT delivery, object_key, last_modified, {_RECORD_COUNT} AS records,
           delivery > min(delivery) OVER (PARTITION BY object_key) AS reread
    FROM files f WHERE coalesce(last_modified >= checkpoint, true) AND first_of_its_time
"""

MISSED_FILES = f"""
    WITH {LANDING_CTES}
    SELECT object_key, delivery, checkpoint, date_diff('second', last_modified, checkpoint) AS seconds_behind,
           {_RECORD_COUNT} AS records,
           EXISTS (FROM files WHERE object_key = f.object_key AND delivery > f.delivery AND on_time) AS superseded
    FROM files f WHERE NOT on_time
"""

MISMATCHED_ORDERS = f"""
    WITH {LANDING_CTES},
    stepwise AS (SELECT orderid, object_key, ({FIELDS}) AS fields FROM records WHERE on_time QUALIFY {IS_LATEST_RECORD}),
    whole AS (SELECT orderid, object_key, ({FIELDS}) AS fields FROM records WHERE latest QUALIFY {IS_LATEST_RECORD})
    SELECT orderid,
           CASE WHEN stepwise.object_key IS NULL THEN 'missing'
                WHEN whole.object_key IS NULL THEN 'orphaned' ELSE 'different' END AS finding,
           stepwise.object_key AS incremental_file, whole.object_key AS full_file
    FROM stepwise FULL JOIN whole USING (orderid)
    WHERE stepwise.fields IS DISTINCT FROM whole.fields
"""

REJECTED_LINES = f"""
    WITH {LANDING_CTES}
    SELECT object_key, delivery, line_no,
           CASE WHEN object IS NULL THEN 'malformed'
                WHEN orderid IS NULL THEN 'no_key'
                WHEN ts IS NOT NULL AND {ORDER_TIME} IS NULL THEN 'bad_ts'
                WHEN order_value IS NOT NULL AND {AMOUNT} IS NULL THEN 'bad_value' END AS reason,
           line AS raw_line
    FROM parsed WHERE reason IS NOT NULL
"""
