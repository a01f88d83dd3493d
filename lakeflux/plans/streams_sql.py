"""DuckDB reference queries for the final output of the streaming jobs."""

from lakeflux.plans.common_sql import (
    AMOUNT,
    FIELDS,
    LANDING_CTES,
    ORDER_TIME,
    VERSIONS_CTES,
)

_IS_LAST_LANDED = """
    row_number() OVER (
        PARTITION BY orderid ORDER BY delivery DESC, last_modified DESC, object_key DESC, line_no DESC
    ) = 1
"""

LAST_LANDED_ORDERS = (
    f"WITH {LANDING_CTES} SELECT {FIELDS} FROM records QUALIFY {_IS_LAST_LANDED}"
)

ORDERS_FROM_FIRST_FILE_VERSIONS = f"""
    WITH {LANDING_CTES}
    SELECT {FIELDS} FROM records r
    WHERE delivery = (SELECT min(delivery) FROM files WHERE object_key = r.object_key)
    QUALIFY {_IS_LAST_LANDED}
"""

ORDERS_WITH_VERSION_COUNTS = f"""
    WITH {VERSIONS_CTES}
    SELECT {FIELDS}, count(change_id) OVER (PARTITION BY orderid) AS versions FROM versions
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY ts DESC, batch_no DESC, change_id DESC) = 1
"""

DISTINCT_VERSIONS = (
    f"SELECT DISTINCT {FIELDS} FROM order_changes WHERE orderid IS NOT NULL"
)

HOURLY_CHANGES = f"""
    SELECT date_trunc('hour', {ORDER_TIME}) AS hour_start, priority, count(*) AS changes,
           CAST(sum({AMOUNT}) AS BIGINT) AS total_value
    FROM order_changes WHERE hour_start IS NOT NULL GROUP BY ALL
"""

MONTHLY_RIDES_OF_ALL_TRIPS = """
    SELECT year, month, count(*) AS total_rides, sum(total_amount) AS total_amount_earned
    FROM (FROM taxi_trips UNION ALL FROM late_trips) GROUP BY ALL
"""
