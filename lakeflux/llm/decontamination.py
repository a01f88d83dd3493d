"""Detect and remove documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeflux.llm.documents import to_keyed_rows
from lakeflux.llm.positional_index import PositionalIndex
from lakeflux.operators.skew import salted_anti_join
from lakeflux.workspace import Workspace

_DOCUMENT_KEYS = ["segment", "doc_no"]


def _count_newly_covered_words(condition: Column) -> Column:
    """Count a match's words not covered by earlier matches in its document, among matches that meet `condition`."""
    preceding = (
        Window.partitionBy(*_DOCUMENT_KEYS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end = F.when(condition, F.col("end"))
    return F.greatest(end - F.greatest("start", F.max(end).over(preceding)), F.lit(0))


def measure_contamination(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    window: int = 13,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Measure each indexed row's n-gram overlap with the benchmark; see `PositionalIndex.search`.

    Returns `key`, `doc_id`, `n_words` and `matches`. Exact matches determine `n_hit` (the number of words they
    cover), the sorted `item_ids`, and `contaminated` (`n_hit` is positive and at least `min_percent` percent of
    the words). `n_near` and `suspect` are the equivalents over all matches, including those with up to `slop`
    inserted words.

    A text with no words is never flagged, and an empty benchmark flags nothing. Items with a null ID count
    towards the overlap but are omitted from `item_ids`. Rows with null or duplicate IDs each get a result.
    Long texts are not truncated, extra columns are ignored, and empty input produces empty output.
    """

    def meets_threshold(n_covered: Column) -> Column:
        return (n_covered > 0) & (100 * n_covered >= min_percent * F.col("n_words"))

    coverage_cols = {
        "hit": _count_newly_covered_words(F.col("exact")),
        "near": _count_newly_covered_words(F.lit(True)),
    }
    matches_df = index.search(benchmark_df, window, slop).withColumns(coverage_cols)
    hits_df = matches_df.groupBy(*_DOCUMENT_KEYS).agg(
        F.sum("hit").alias("n_hit"),
        F.sum("near").alias("n_near"),
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias(
            "item_ids"
        ),
        F.sort_array(
            F.collect_list(F.struct("start", "end", "item_id", "exact"))
        ).alias("matches"),
    )
    metrics_df = (
        index.documents()
        .join(hits_df, _DOCUMENT_KEYS, "left")
        .fillna(0, ["n_hit", "n_near"])
    )
    return metrics_df.select(
        "key",
        "key.doc_id",
        "n_words",
        F.coalesce("matches", F.array()).alias("matches"),
        "n_hit",
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        meets_threshold(F.col("n_hit")).alias("contaminated"),
        "n_near",
        meets_threshold(F.col("n_near")).alias("suspect"),
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    workspace: Workspace,
    window: int = 13,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the rows that `measure_contamination` flags as `suspect`, preserving all input columns.

    With `slop=0`, `suspect` is equivalent to `contaminated`.
    """
    with workspace.scratch() as scratch:
        report_df = measure_contamination(
            PositionalIndex.build(docs_df, scratch),
            benchmark_df,
            window,
            slop,
            min_percent,
        )
        suspect_keys_df = workspace.materialize(
            report_df.filter("suspect").select("key").distinct()
        )
    return salted_anti_join(to_keyed_rows(docs_df), suspect_keys_df, ["key"]).select(
        "row.*"
    )
