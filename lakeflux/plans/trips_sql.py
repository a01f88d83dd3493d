"""DuckDB SQL queries for the expected results of the trip jobs."""

_NORMALIZED_COLUMNS = "* REPLACE (nullif(year, '') AS year, nullif(month, '') AS month, nullif(type, '') AS type)"
_TOTALS = "count(*) AS total_rides, sum(total_amount) AS total_amount_earned"

# Union of both trip tables, with empty partition values converted to null to match a partitioned write.
_TRIPS_CTE = f"""
    trips AS (SELECT {_NORMALIZED_COLUMNS}, false AS late FROM taxi_trips UNION ALL SELECT {_NORMALIZED_COLUMNS}, true FROM late_trips)
"""

MONTHLY_RIDES = f"WITH {_TRIPS_CTE} SELECT year, month, {_TOTALS} FROM trips WHERE NOT late GROUP BY ALL"

MONTHLY_RIDES_PER_RUN = f"""
    WITH {_TRIPS_CTE}
    SELECT run_no, year, month, outcome, {_TOTALS}
    FROM trips
    JOIN (VALUES (1, 'created'), (2, 'refused'), (3, 'replaced')) runs(run_no, outcome) ON run_no = 3 OR NOT late
    GROUP BY ALL
"""

VENDOR_FARES = """
    SELECT vendorid, year, month, count(*) AS total_rides, sum(fare_amount) AS total_fare FROM taxi_trips GROUP BY ALL
"""

CORRECTED_MONTHLY_RIDES = f"""
    WITH {_TRIPS_CTE}
    SELECT year, month, {_TOTALS}, bool_or(late) AS refreshed
    FROM (
        SELECT * FROM trips
        QUALIFY late = bool_or(late) OVER (PARTITION BY year, month, type, vendorid, pickup_datetime, dropoff_datetime)
    )
    GROUP BY ALL
"""

VALIDATED_MONTHLY_RIDES = """
    WITH checked AS (
        SELECT *, CASE WHEN row_number() OVER (PARTITION BY taxi_trips) > 1 THEN 'repeated'
                       WHEN NOT coalesce(pickup_datetime <= dropoff_datetime, false) THEN 'bad_time'
                       WHEN NOT coalesce(isfinite(total_amount) AND total_amount >= 0, false) THEN 'bad_amount'
                       ELSE 'none' END AS fault
        FROM taxi_trips
    )
    SELECT year, month, count(*) FILTER (fault = 'none') AS total_rides,
           sum(total_amount) FILTER (fault = 'none') AS total_amount_earned,
           count(*) FILTER (fault = 'repeated') AS repeated, count(*) FILTER (fault = 'bad_time') AS bad_time,
           count(*) FILTER (fault = 'bad_amount') AS bad_amount
    FROM checked GROUP BY ALL
"""

LAST_QUARTER_OF_2023 = f"SELECT {_NORMALIZED_COLUMNS} FROM taxi_trips WHERE year = '2023' AND month IN ('10', '11', '12')"

DISCOVERED_PARTITIONS = f"""
    WITH {_TRIPS_CTE}
    SELECT year, month, type, CASE WHEN bool_and(late) THEN 2 ELSE 1 END AS found_in,
           count(*) FILTER (NOT late) AS rows_first, count(*) AS rows_second
    FROM trips GROUP BY ALL
"""

TRIPS_BY_KEY = f"""
    WITH {_TRIPS_CTE}
    SELECT * EXCLUDE (late) FROM trips
    WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year, month, type, vendorid, pickup_datetime, dropoff_datetime
        ORDER BY late DESC, total_amount DESC, fare_amount DESC, trip_distance DESC, ratecode DESC,
                 passenger_count DESC, payment_type DESC
    ) = 1
"""

OVERWRITTEN_PARTITION_TOTALS = f"""
    WITH {_TRIPS_CTE}
    SELECT year, month, type, late AS overwritten, {_TOTALS}
    FROM (SELECT * FROM trips QUALIFY late = bool_or(late) OVER (PARTITION BY year, month, type))
    GROUP BY ALL
"""

PARTITION_REASSIGNMENT_COUNTS = f"""
    WITH {_TRIPS_CTE},
    routed AS (
        SELECT year, month, type,
               coalesce(printf('%04d', year(pickup_datetime)), year) AS right_year,
               coalesce(printf('%02d', month(pickup_datetime)), month) AS right_month,
               year IS DISTINCT FROM right_year OR month IS DISTINCT FROM right_month AS moves
        FROM trips WHERE NOT late
    )
    SELECT year, month, type, count(*) FILTER (NOT arrived) AS rows_before,
           count(*) FILTER (NOT arrived AND moves) AS moved_out,
           count(*) FILTER (arrived AND moves) AS moved_in, count(*) FILTER (arrived) AS rows_after
    FROM (
        SELECT year, month, type, moves, false AS arrived FROM routed
        UNION ALL
        SELECT right_year, right_month, type, moves, true FROM routed
    )
    GROUP BY ALL
"""

PARTITION_TOTALS = (
    f"WITH {_TRIPS_CTE} SELECT year, month, type, {_TOTALS} FROM trips GROUP BY ALL"
)

COLUMN_PROFILES = """
    WITH trips AS (
        SELECT * REPLACE (nullif(year, '') AS year, nullif(month, '') AS month, nullif(type, '') AS type)
        FROM taxi_trips
    ),
    tbl_orders AS (FROM stored_orders UNION ALL BY NAME FROM order_changes WHERE orderid IS NOT NULL),
    profiles AS (
        SELECT 'trips' AS table_name, * FROM (UNPIVOT (
            SELECT (typeof(first(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) FROM trips
        ) ON COLUMNS(*))
        UNION ALL
        SELECT 'tbl_orders', * FROM (UNPIVOT (
            SELECT (typeof(first(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) FROM tbl_orders
        ) ON COLUMNS(*))
    )
    SELECT table_name, name AS column_name,
           CASE value[1] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(value[1]) END AS data_type,
           list_position(['year', 'month', 'type'], name) AS partition_level, value[2] AS table_rows,
           value[3] AS filled, CASE WHEN partition_level > 0 THEN value[4] END AS partition_values
    FROM profiles
"""
