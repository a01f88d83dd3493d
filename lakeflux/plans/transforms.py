"""Jobs that preview batches and transform them with SQL before they are written.

Each transform takes its query as an argument. `{table}` is a placeholder for the target table's catalog name.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeflux.jobs.ingest import IngestJob
from lakeflux.operators.frames import iter_batches
from lakeflux.operators.ranking import top_n_per_group
from lakeflux.operators.transform import sql_transform
from lakeflux.plans.datasets import ORDER_COLUMNS, ORDER_FIELDS, load
from lakeflux.plans.orders import (
    BASKET,
    ingest_config,
    landing_folder,
    order_spec,
    stored_order_table,
)
from lakeflux.sources.json_feed import JsonFeed
from lakeflux.tables.copy_on_write import CopyOnWriteTable
from lakeflux.tables.spec import TableSpec
from lakeflux.workspace import Workspace

CAST_ORDERS = r"""
    SELECT change_id, orderid, customer_id, priority,
           CASE WHEN ts RLIKE r'\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z'
                THEN try_cast(ts AS TIMESTAMP_NTZ) END AS order_time,
           CASE WHEN order_value RLIKE r'\A-?\d{1,9}\z' THEN try_cast(order_value AS BIGINT) END AS amount
    FROM temp
    WHERE orderid IS NOT NULL
"""

AGGREGATE_CUSTOMERS = r"""
    SELECT customer_id, batch_no, count(*) AS changes, count(DISTINCT orderid) AS order_count,
           sum(CASE WHEN order_value RLIKE r'\A-?\d{1,9}\z' THEN try_cast(order_value AS BIGINT) END) AS total_value,
           max(ts) AS last_ts
    FROM temp
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, batch_no
"""

# Deduplicate to the latest change per order first, so hot keys do not skew the downstream join.
_LATEST_CHANGES = """
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY ts DESC, change_id DESC) AS place FROM temp
    )
    WHERE place = 1
"""

FILL_FROM_TABLE = f"""
    SELECT orderid, winner.ts, winner.change_id,
           coalesce(winner.customer_id, stored.customer_id) AS customer_id,
           coalesce(winner.order_value, stored.order_value) AS order_value,
           coalesce(winner.priority, stored.priority) AS priority
    FROM ({_LATEST_CHANGES}) AS winner LEFT JOIN {{table}} AS stored USING (orderid)
"""

FLATTEN_BASKETS = """
    WITH latest AS (
        SELECT orderid, max_by(struct(customer_id, basket), _arrival) AS version FROM temp GROUP BY orderid
    )
    SELECT orderid, place + 1 AS item_no, item.sku, item.qty, version.customer_id
    FROM latest LATERAL VIEW posexplode(version.basket) AS place, item
"""

DEFINE_ORDER_AMOUNT = r"""
    CREATE OR REPLACE TEMPORARY FUNCTION order_amount(written STRING) RETURNS BIGINT
    RETURN CASE WHEN written RLIKE r'\A-?\d{1,9}\z' THEN try_cast(written AS BIGINT) END
"""

TRACK_VALUE_CHANGE = f"""
    SELECT orderid, winner.customer_id, winner.ts, winner.order_value, winner.priority,
           order_amount(winner.order_value) - order_amount(stored.order_value) AS value_change
    FROM ({_LATEST_CHANGES}) AS winner LEFT JOIN {{table}} AS stored USING (orderid)
"""


def batch_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Print the schema of the change batches and return the first rows of each batch."""
    changes = load(spark, data_dir, "order_changes")
    changes.printSchema()
    preview = top_n_per_group(changes, ["batch_no"], ["change_id"], rows)
    return preview.select("batch_no", "row_no", "change_id", *ORDER_FIELDS)


def sql_transform_typed(
    spark: SparkSession, data_dir: str, query: str = CAST_ORDERS
) -> DataFrame:
    """Cast order strings to typed columns. Invalid timestamps and amounts become null instead of failing the batch."""
    return sql_transform(load(spark, data_dir, "order_changes"), query)


def sql_transform_aggregate(
    spark: SparkSession, data_dir: str, query: str = AGGREGATE_CUSTOMERS
) -> DataFrame:
    """Aggregate and upsert each batch to maintain a table of each customer's latest batch of activity."""
    workspace = Workspace(spark, "sql_transform_aggregate")
    table = CopyOnWriteTable(
        spark, TableSpec(workspace.path("customer_activity"), keys="customer_id")
    )
    for _, batch in iter_batches(load(spark, data_dir, "order_changes"), "batch_no"):
        table.upsert(sql_transform(batch, query))
    return table.read_as(
        "customer_id string, batch_no int, changes bigint, order_count bigint, total_value bigint, last_ts string"
    )


def sql_transform_lookup(
    spark: SparkSession, data_dir: str, query: str = FILL_FROM_TABLE
) -> DataFrame:
    """Upsert all changes as partial updates, using the query to fill missing values from the target table."""
    workspace = Workspace(spark, "sql_transform_lookup")
    table = stored_order_table(
        workspace, data_dir, name=workspace.table_name("tbl_orders")
    )
    changes, _ = table.screen(load(spark, data_dir, "order_changes"))
    table.upsert(sql_transform(changes, query.replace("{table}", table.spec.name)))
    return table.read_as(f"{ORDER_COLUMNS}, change_id bigint")


def sql_transform_flatten(
    spark: SparkSession, data_dir: str, query: str = FLATTEN_BASKETS
) -> DataFrame:
    """Ingest the landing folder into a table of order lines, one per item in each order's latest basket."""
    workspace = Workspace(spark, "sql_transform_flatten")
    landing = landing_folder(workspace, data_dir)
    landing.restore_latest()
    config = ingest_config(
        workspace,
        landing.path,
        order_spec(
            workspace, location=workspace.path("order_lines"), keys="orderid, item_no"
        ),
        feed=JsonFeed(
            fields=f"{ORDER_COLUMNS}, {BASKET}",
            required=("orderid",),
            infer=False,
            keep_unfit=True,
        ),
        transform_sql=query,
    )
    job = IngestJob(spark, config, landing.list_files)
    job.run()
    return job.table.read_as(
        "orderid string, item_no int, sku string, qty bigint, customer_id string"
    )


def sql_transform_custom(
    spark: SparkSession, data_dir: str, query: str = TRACK_VALUE_CHANGE
) -> DataFrame:
    """Transform each batch with a custom query, upsert it, and return the table including any added columns.

    The default query uses a window, a join and a SQL UDF. It adds `value_change`, the change in each
    order's value from its most recent upsert.
    """
    workspace = Workspace(spark, "sql_transform_custom")
    table = stored_order_table(
        workspace, data_dir, name=workspace.table_name("tbl_orders")
    )
    spark.sql(DEFINE_ORDER_AMOUNT)
    for batch_no, batch in iter_batches(
        load(spark, data_dir, "order_changes"), "batch_no"
    ):
        changes, _ = table.screen(batch, str(batch_no))
        table.upsert(sql_transform(changes, query.replace("{table}", table.spec.name)))
    return table.read()
