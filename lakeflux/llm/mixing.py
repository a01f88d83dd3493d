"""Sample a training mixture whose token counts follow target weights, using only DataFrame functions.

Documents are grouped into a hierarchy, by default domain, language and source. The token budget is allocated
top-down, with each node splitting its budget among its children by weight. If a child lacks capacity, its
shortfall is redistributed to its siblings, and to the parent's siblings only once those are exhausted. Each
leaf then samples documents epoch by epoch until its budget is met, with a separate seeded order per epoch.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeflux.functions.columns import column
from lakeflux.llm.documents import doc_id
from lakeflux.operators.skew import salted_left_join
from lakeflux.workspace import Workspace

WILDCARD = "*"


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a training mixture.

    Args:
        weights: each node's weight relative to its siblings, keyed by path, such as `("web",)` or `("web", "en")`.
            `WILDCARD` matches any value, and the path with the fewest wildcards takes precedence. Unlisted nodes
            default to 1, and a weight of 0 excludes a subtree. Null is treated as a regular value.
        levels: the columns that make up a document's path.
        total_tokens: the total token budget. Defaults to the corpus token count.
        max_epochs: the maximum number of times a document can be sampled.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    levels: tuple[str, ...] = ("domain", "lang", "source")
    total_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "A mixture needs a level, an epoch and a budget that is not negative."
            )
        for path, weight in self.weights.items():
            if not (
                isinstance(path, tuple)
                and 0 < len(path) <= len(self.levels)
                and 0 <= weight < math.inf
            ):
                raise ValueError(
                    f"{path!r}: {weight!r} is not the path and weight of a node."
                )

    def weight_at(self, depth: int) -> Column:
        """Return the weight of the node identified by the first `depth` elements of the `path` column."""
        weight = F.lit(1.0)
        for path in sorted(
            (path for path in self.weights if len(path) == depth),
            key=lambda path: -path.count(WILDCARD),
        ):
            matches = F.lit(True)
            for level, value in enumerate(path):
                if value != WILDCARD:
                    matches &= F.col("path")[level].eqNullSafe(value)
            weight = F.when(matches, float(self.weights[path])).otherwise(weight)
        return weight


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words, which approximates a token count without a tokenizer."""
    return F.regexp_count(text, F.lit(r"\S+"))


def _exclusive_running_sum(col_name: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(col_name).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )


def _allocate_child_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget (`offer`) among its children by weight, capping each at its capacity.

    Uses water-filling: every child gets `min(capacity, level * weight)`. In order of saturation, each child gives
    a candidate level that assumes all earlier children are at capacity. The actual level is the maximum candidate.
    """
    by_parent = Window.partitionBy("parent")
    saturation = F.col("capacity") / F.col("weight")
    asc = by_parent.orderBy(saturation, "node")
    desc = by_parent.orderBy(saturation.desc(), F.desc("node"))
    candidate_level = (
        F.col("offer") - _exclusive_running_sum("capacity", asc)
    ) / F.sum("weight").over(desc)
    allocation = F.least(
        "capacity", F.max("proposal").over(by_parent) * F.col("weight")
    )
    # Round the running total so that the integer budgets still sum to the total allocation.
    budget = F.round(F.sum("share").over(asc)) - F.round(
        _exclusive_running_sum("share", asc)
    )
    allocated_df = nodes.withColumn("proposal", candidate_level).withColumn(
        "share", allocation
    )
    return allocated_df.select("node", budget.cast("bigint").alias("budget"))


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the leaves (`path`, `tokens`) with a `budget` column, dropping those that are excluded or have no tokens.

    Budgets sum to the mixture's total token budget, or to the available capacity if that is smaller.
    """
    depths = range(1, len(mixture.levels) + 1)
    total_tokens = mixture.total_tokens
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    weighted_df = leaves.withColumn("weights", F.array(*map(mixture.weight_at, depths)))
    eligible_df = weighted_df.filter(
        (F.array_min("weights") > 0) & (F.col("tokens") > 0)
    )
    budgets_df = None
    for depth in depths:
        nodes_df = eligible_df.groupBy(F.slice("path", 1, depth).alias("node")).agg(
            (F.sum("tokens") * mixture.max_epochs).alias("capacity"),
            F.max(F.col("weights")[depth - 1]).alias("weight"),
        )
        nodes_df = nodes_df.withColumn("parent", F.slice("node", 1, depth - 1))
        if budgets_df is None:
            budgets_df = _allocate_child_budgets(
                nodes_df.withColumn("offer", F.lit(total_tokens))
            )
        else:
            budgets_df = _allocate_child_budgets(
                nodes_df.join(budgets_df.toDF("parent", "offer"), "parent")
            )
    return leaves.join(budgets_df.toDF("path", "budget"), "path")


def _sampling_key(seed: int, epoch_col: str) -> Column:
    """Return a document's pseudorandom sort key for an epoch, in the range [0, 2^63)."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col(epoch_col).cast("bigint"), "doc_id"), 1
    )


def _find_sampling_cutoffs(sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Find the sampling key at which each leaf's final, partial epoch meets its remaining budget (`rest`).

    A leaf with n documents is bucketed into about sqrt(n) key ranges. Token totals per bucket identify the one
    containing the cutoff, and only that bucket is sorted, which avoids shuffling an entire leaf to one task.
    """
    df = salted_left_join(
        sizes, plan.select("path", "documents", "full_epochs", "rest"), ["path"]
    ).filter("rest > 0")
    df = df.withColumn("draw", _sampling_key(seed, "full_epochs"))
    df = df.withColumn(
        "range", F.floor(F.col("draw") / 2.0**63 * F.ceil(F.sqrt("documents")))
    )

    def find_cutoff(candidates_df: DataFrame, order_col: str) -> DataFrame:
        totals_df = candidates_df.groupBy("path", "rest", order_col).agg(
            F.sum("n_tokens").alias("tokens")
        )
        remaining = F.col("rest") - _exclusive_running_sum(
            "tokens", Window.partitionBy("path").orderBy(order_col)
        )
        return (
            totals_df.withColumn("rest", remaining)
            .filter(F.col("rest").between(1, F.col("tokens")))
            .drop("tokens")
        )

    cutoff_buckets_df = df.drop("rest").join(
        find_cutoff(df, "range"), ["path", "range"]
    )
    return find_cutoff(cutoff_buckets_df, "draw").select(
        "path", F.col("draw").alias("last_draw")
    )


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    workspace: Workspace,
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document and epoch, with the input columns plus `n_tokens`, `epoch` and `draw`.

    These three overwrite input columns of the same name. `epoch` is zero-based, and `draw` is the sort key within
    an epoch. Documents are never truncated, so a leaf can exceed its budget by less than its last sample. The
    result depends on ids and the seed, not on partitioning, and raising a leaf's budget only adds to its sample.

    `tokens` is the token count per document, by default the word count of `text`. Null and negative counts are
    treated as 0. Such documents are sampled normally unless their entire leaf has no tokens. Within a leaf, rows
    with duplicate or null ids have the same sort key and are sampled together. A null level value is treated as
    a regular node, and empty input returns an empty DataFrame.
    """
    token_count = word_count(F.col("text")) if tokens is None else tokens
    keyed_df = docs.select(
        F.array(*[column(level).cast("string") for level in mixture.levels]).alias(
            "path"
        ),
        doc_id(),
        F.greatest(token_count.cast("bigint"), F.lit(0)).alias("n_tokens"),
        F.struct("*").alias("row"),
    )
    with workspace.scratch() as scratch:
        sizes_df = scratch.materialize(keyed_df.drop("row"))
        leaves_df = sizes_df.groupBy("path").agg(
            F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents")
        )
        epoch_cols = {
            "full_epochs": F.expr("budget div tokens"),
            "rest": F.col("budget") % F.col("tokens"),
        }
        plan_df = scratch.materialize(
            allocate_leaf_budgets(scratch.materialize(leaves_df), mixture).withColumns(
                epoch_cols
            )
        )
        cutoffs_df = plan_df.select("path", "full_epochs").join(
            _find_sampling_cutoffs(sizes_df, plan_df, mixture.seed), "path", "left"
        )
        cutoffs_df = workspace.materialize(cutoffs_df.hint("rebalance"))

    in_last_epoch = F.when(
        _sampling_key(mixture.seed, "full_epochs") <= F.col("last_draw"), 1
    ).otherwise(0)
    counts_df = salted_left_join(keyed_df, cutoffs_df, ["path"]).withColumn(
        "times", F.col("full_epochs") + in_last_epoch
    )
    sampled_df = counts_df.filter("times > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("times") - 1))
    )
    row = (
        F.col("row")
        .withField("n_tokens", F.col("n_tokens"))
        .withField("epoch", F.col("epoch"))
    )
    return sampled_df.select(
        row.withField("draw", _sampling_key(mixture.seed, "epoch")).alias("row")
    ).select("row.*")
