"""DuckDB SQL fragments shared by the reference queries."""

FIELDS = "orderid, customer_id, ts, order_value, priority"

AMOUNT = "CASE WHEN regexp_full_match(order_value, '-?[0-9]{1,9}') THEN TRY_CAST(order_value AS BIGINT) END"

ORDER_TIME = r"""
    CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
          AND NOT starts_with(ts, '0000')
         THEN TRY_CAST(ts AS TIMESTAMP) END
"""

YEAR_AND_MONTH = r"""
    CASE WHEN regexp_matches(ts, '^\d{4}-\d\d') THEN ts[1:4] END AS year,
    CASE WHEN regexp_matches(ts, '^\d{4}-\d\d') THEN ts[6:7] END AS month
"""

# `files` flags files strictly newer than the checkpoint (`on_time`) and the final version of each file (`latest`).
# `lines` holds the non-blank lines, with a null `object` if malformed. `records` holds those with a non-null key.
LANDING_CTES = r"""
    files AS (
        SELECT *, coalesce(last_modified > checkpoint, true) AS on_time
        FROM (
            SELECT *,
                   (SELECT max(last_modified) FROM landing_files e WHERE e.delivery < f.delivery) AS checkpoint,
                   delivery = max(delivery) OVER (PARTITION BY object_key) AS latest,
                   delivery = min(delivery) OVER (PARTITION BY object_key, last_modified) AS first_of_its_time,
                   CAST(dense_rank() OVER (ORDER BY delivery) AS INTEGER) AS run_no
            FROM landing_files f
        )
    ),
    lines AS (
        SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
        FROM (
            SELECT * EXCLUDE (body, pieces), unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
            FROM (SELECT *, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS pieces FROM files)
        )
        WHERE NOT regexp_full_match(line, '[ \t]*')
    ),
    parsed AS (
        SELECT *, object ->> 'orderid' AS orderid, object ->> 'customer_id' AS customer_id, object ->> 'ts' AS ts,
               object ->> 'order_value' AS order_value, object ->> 'priority' AS priority
        FROM lines
    ),
    records AS (SELECT * FROM parsed WHERE orderid IS NOT NULL)
"""

IS_TEXT = "NOT IN ('OBJECT', 'ARRAY')"

IS_LATEST_RECORD = "row_number() OVER (PARTITION BY orderid ORDER BY last_modified DESC, object_key DESC, line_no DESC) = 1"

# `versions` unions stored orders (batch 0) and changes with a non-null key; `winners` deduplicates by order and batch.
VERSIONS_CTES = f"""
    versions AS (
        SELECT {FIELDS}, 0 AS batch_no, CAST(NULL AS BIGINT) AS change_id FROM stored_orders
        UNION ALL
        SELECT {FIELDS}, batch_no, change_id FROM order_changes WHERE orderid IS NOT NULL
    ),
    winners AS (
        SELECT * FROM versions
        QUALIFY row_number() OVER (PARTITION BY orderid, batch_no ORDER BY ts DESC, change_id DESC) = 1
    )
"""

# Deduplicates `versions`, treating all changes as a single batch that replaces matching stored rows.
IS_LATEST_IN_SINGLE_BATCH = "row_number() OVER (PARTITION BY orderid ORDER BY batch_no > 0 DESC, ts DESC, change_id DESC) = 1"
