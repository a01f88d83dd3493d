"""Approximate statistics for table sizing and monitoring, where exact results would require a full shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux.functions.text import extract_year_month
from lakeflux.operators.sketches import estimated_distinct, frequent_values, quantiles
from lakeflux.plans.datasets import ORDER_FIELDS, load


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions per month across stored orders and changes, and estimate distinct customers and orders."""
    changes_df = load(spark, data_dir, "order_changes").select(*ORDER_FIELDS)
    versions_df = load(spark, data_dir, "stored_orders").unionByName(changes_df)
    return (
        versions_df.withColumns(extract_year_month(F.col("ts")))
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("versions"),
            estimated_distinct(F.col("customer_id")).alias("customers"),
            estimated_distinct(F.col("orderid")).alias("order_count"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of trip amounts per month."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles_df = quantiles(
        load(spark, data_dir, "taxi_trips"),
        ["year", "month"],
        "total_amount",
        probabilities,
    )
    return quantiles_df.withColumnRenamed("measured_rows", "priced_rides")


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find frequent order IDs, customer IDs and priorities in the feed to check candidate keys for skew."""
    return frequent_values(
        load(spark, data_dir, "order_changes"),
        ["orderid", "customer_id", "priority"],
        min_share,
    )
