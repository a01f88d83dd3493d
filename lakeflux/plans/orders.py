"""Shared definitions for the order jobs: the feed schema, keyed table specs and monthly rollup."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflux.functions.columns import ARRIVAL_COL
from lakeflux.functions.text import whole_number, extract_year_month
from lakeflux.jobs.config import IngestConfig
from lakeflux.operators.rollup import Rollup
from lakeflux.plans.datasets import ORDER_COLUMNS, load
from lakeflux.sources.archive import RestoredFolder
from lakeflux.sources.incremental import Selection
from lakeflux.sources.json_feed import JsonFeed
from lakeflux.tables.copy_on_write import CopyOnWriteTable
from lakeflux.tables.spec import TableSpec
from lakeflux.workspace import Workspace

BASKET = "basket array<struct<sku string, qty bigint>>"
OPTIONAL_FIELDS = f"channel string, note string, discount double, shipping struct<zone string, express boolean>, {BASKET}"

ORDER_FEED = JsonFeed(
    fields=ORDER_COLUMNS,
    optional_fields=OPTIONAL_FIELDS,
    required=("orderid",),
    keep_unfit=True,
)

ORDERS_PER_MONTH = Rollup(
    ("year", "month"), "amount", count_as="total_orders", sum_as="total_value"
)


def with_month_and_amount(orders: DataFrame) -> DataFrame:
    """Add `year` and `month` from `ts`, and `amount` from `order_value`. Unparseable values yield null."""
    return orders.withColumns(
        {
            **extract_year_month(F.col("ts")),
            "amount": whole_number(F.col("order_value")),
        }
    )


def with_transient_change_id(changes: DataFrame) -> DataFrame:
    """Rename `change_id` to the arrival column, so it breaks ties within a batch but is not written to the table."""
    return changes.withColumnRenamed("change_id", ARRIVAL_COL)


def order_spec(workspace: Workspace, **options: Any) -> TableSpec:
    """Build a table spec keyed by `orderid` that quarantines rows with no key. `options` override the defaults."""
    defaults = {
        "location": workspace.path("orders"),
        "keys": "orderid",
        "rejects_location": workspace.path("rejected_rows"),
    }
    return TableSpec(**{**defaults, **options})


def change_spec(workspace: Workspace, **options: Any) -> TableSpec:
    """Build an order table spec that deduplicates each batch by highest `ts`, then highest `change_id`."""
    return order_spec(
        workspace, **{"order_by": "ts", "tie_break": "change_id", **options}
    )


def stored_order_table(
    workspace: Workspace, data_dir: str, **options: Any
) -> CopyOnWriteTable:
    """Return a `change_spec` table initialized from `stored_orders`."""
    table = CopyOnWriteTable(workspace.spark, change_spec(workspace, **options))
    table.start_from(load(workspace.spark, data_dir, "stored_orders"))
    return table


def landing_folder(
    workspace: Workspace, data_dir: str, archive: str = "landing_files"
) -> RestoredFolder:
    """Return an empty landing folder into which the files archived in an input table can be restored."""
    return RestoredFolder(
        load(workspace.spark, data_dir, archive), workspace.path("landing")
    )


def ingest_config(
    workspace: Workspace, source: str, table: TableSpec, **options: Any
) -> IngestConfig:
    """Configure an order ingest that reads files strictly newer than the checkpoint and quarantines invalid lines."""
    defaults = {
        "checkpoint_location": workspace.path("checkpoints"),
        "feed": ORDER_FEED,
        "quarantine_location": workspace.path("quarantine"),
        "selection": Selection.NEWER,
    }
    return IngestConfig(source, table, **{**defaults, **options})
