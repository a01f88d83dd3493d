"""DuckDB reference queries for the inventory jobs."""

_INVENTORY_CTES = r"""
    objects AS (
        SELECT *, CASE WHEN contains(relative_path, '/') THEN split_part(relative_path, '/', 1) END AS folder
        FROM (
            SELECT source_path, listed.*, substring(path, length(source_path) + 1) AS relative_path
            FROM (SELECT DISTINCT *, 's3://' || bucket_name || '/' || object_key AS path FROM object_listing) listed
            JOIN ingest_sources ON starts_with(path, source_path)
        )
    ),
    files AS (SELECT * FROM objects WHERE NOT ends_with(path, '/')),
    saved AS (
        SELECT source_path, target_table, body,
               (CASE WHEN json_valid(body) THEN body END) ->> 'last_processed_time_stamp_of_file' AS written
        FROM ingest_sources LEFT JOIN checkpoint_docs ON doc_name = sha256(source_path) || '.json'
    ),
    positions AS (
        SELECT source_path, target_table,
               CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\+00:00')
                    THEN TRY_CAST(written[1:19] AS TIMESTAMP) END AS watermark,
               CASE WHEN body IS NULL THEN 'new' WHEN watermark IS NULL THEN 'unreadable' ELSE 'ok' END AS state
        FROM saved
    ),
    pending AS (
        SELECT files.* FROM files JOIN positions USING (source_path) WHERE state = 'new' OR last_modified > watermark
    )
"""

FILES_PER_SOURCE = f"""
    WITH {_INVENTORY_CTES} SELECT source_path, path, relative_path, folder, last_modified, size_bytes FROM files
"""

FOLDER_TOTALS = f"""
    WITH {_INVENTORY_CTES}
    SELECT source_path, objects.folder, count(files.path) AS files,
           CAST(coalesce(sum(files.size_bytes), 0) AS BIGINT) AS total_bytes, max(files.last_modified) AS newest
    FROM objects LEFT JOIN files USING (source_path, path)
    WHERE objects.folder IS NOT NULL
    GROUP BY source_path, objects.folder
"""

PROCESSING_ORDER = f"""
    WITH {_INVENTORY_CTES}
    SELECT source_path, path, last_modified,
           row_number() OVER (PARTITION BY source_path ORDER BY last_modified, path) AS oldest_first,
           row_number() OVER (PARTITION BY source_path ORDER BY last_modified DESC, path) AS newest_first
    FROM files
"""

UNWATCHED_FILE_TOTALS = f"""
    WITH {_INVENTORY_CTES}
    SELECT bucket_name, regexp_extract(object_key, '^([^/]*/)?([^/]*/)?') AS prefix, count(*) AS files,
           CAST(sum(size_bytes) AS BIGINT) AS total_bytes, max(last_modified) AS newest
    FROM (SELECT DISTINCT * FROM object_listing) ANTI JOIN objects USING (bucket_name, object_key)
    WHERE NOT ends_with(object_key, '/')
    GROUP BY ALL
"""

PENDING_FILES = (
    f"WITH {_INVENTORY_CTES} SELECT source_path, path, last_modified FROM pending"
)

BACKLOG = f"""
    WITH {_INVENTORY_CTES}
    SELECT source_path, sha256(source_path) AS source_id, state, watermark, count(path) AS pending_files,
           CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS pending_bytes, min(last_modified) AS oldest_pending
    FROM positions LEFT JOIN pending USING (source_path)
    GROUP BY source_path, state, watermark
"""

NEW_CHECKPOINTS = f"""
    WITH {_INVENTORY_CTES}
    SELECT source_path, sha256(source_path) || '.json' AS doc_name, last_modified AS watermark,
           object_key AS file_name, path AS file_path, folder
    FROM pending
    QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY last_modified DESC, path DESC) = 1
"""

BACKLOG_AFTER_RESET = f"""
    WITH {_INVENTORY_CTES}
    SELECT source_path, deleted, pending_before,
           CASE WHEN deleted THEN all_files ELSE pending_before END AS pending_after
    FROM (
        SELECT source_path, target_table = 'tbl_orders' AND state <> 'new' AS deleted,
               (SELECT count(*) FROM pending WHERE source_path = positions.source_path) AS pending_before,
               (SELECT count(*) FROM files WHERE source_path = positions.source_path) AS all_files
        FROM positions
    )
"""
