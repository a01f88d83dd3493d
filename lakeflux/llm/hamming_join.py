"""Linking 64-bit fingerprints that differ in few bits, by the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into partitions and give each a reach, so that the reaches add up to the distance plus one. Two
fingerprints within that distance then differ, in at least one partition, in fewer bits than its reach: the
reach is the partition's threshold plus one, and a reach of 0 skips the partition. Any such allocation finds
every link, so each fingerprint takes the one under which it expects the least work.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflux.llm.arrays import lengths_to_group_ids, slice_by_weight, concat_ranges
from lakeflux.llm.batches import Batches
from lakeflux.llm.components import EDGE_SCHEMA, thin_out
from lakeflux.operators.skew import salted_left_join
from lakeflux.workspace import Workspace

FINGERPRINT_BITS = 64

# A probe is a shuffled row, while a candidate is one XOR inside a task.
_CANDIDATES_PER_PROBE = 50
_HISTOGRAM_BITS = 16
_ROWS_PER_BATCH = 1 << 20


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _project_bits(bits: np.ndarray, places: Sequence[int]) -> np.ndarray:
    return bits[:, places] @ (1 << np.arange(len(places)))


def _count_bit_pairs(rows: Batches) -> Batches:
    together = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
    for batch in rows:
        bits = np.column_stack(
            [_to_bit_matrix(batch[0].to_numpy()), np.ones(len(batch))]
        )
        together += bits.T @ bits
    yield pa.record_batch({"cell": np.arange(together.size), "total": together.ravel()})


def _count_values(groups: Sequence[Sequence[int]], rows: Batches) -> Batches:
    counts = np.zeros((len(groups), 1 << _HISTOGRAM_BITS))
    for batch in rows:
        bits = _to_bit_matrix(batch[0].to_numpy())
        for histogram, places in zip(counts, groups):
            histogram += np.bincount(
                _project_bits(bits, places), minlength=len(histogram)
            )
    seen = np.flatnonzero(counts)
    yield pa.record_batch({"cell": seen, "total": counts.ravel()[seen]})


def _aggregate_counts(
    fingerprints: DataFrame, count: Callable[[Batches], Batches], shape: tuple[int, int]
) -> np.ndarray:
    """Add up, over all fingerprints, the table of fixed shape that each task counts."""
    cells = (
        fingerprints.mapInArrow(count, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    return np.bincount(
        cells[0].to_numpy(), cells[1].to_numpy(), math.prod(shape)
    ).reshape(shape)


def group_bits(
    together: np.ndarray, count: float, n_partitions: int
) -> list[list[int]]:
    """Split the bits into partitions of even size, greedily keeping the most correlated ones together.

    Skew then gathers in few partitions, which a fingerprint can avoid. `together[i, j]` is the number of the
    `count` fingerprints that have both bits set.
    """
    shares = np.diag(together) / count
    spread = np.sqrt(shares * (1 - shares))
    # Bits that never vary are as good as copies of each other.
    correlation = np.outer(spread == 0, spread == 0).astype(float)
    scale = np.outer(spread, spread)
    np.divide(
        np.abs(together / count - np.outer(shares, shares)),
        scale,
        out=correlation,
        where=scale > 0,
    )
    np.fill_diagonal(correlation, 0)
    free = list(range(FINGERPRINT_BITS))
    partitions = []
    for size in map(len, np.array_split(free, n_partitions)):
        members = [free.pop(correlation[np.ix_(free, free)].max(axis=1).argmax())]
        while len(members) < size:
            members.append(
                free.pop(correlation[np.ix_(free, members)].sum(axis=1).argmax())
            )
        partitions.append(members)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share out the reach by dynamic programming, given `costs[partition, reach, fingerprint]`.

    Returns the reaches, as `[partition, fingerprint]`, that add up to the greatest one listed at the least
    cost, and that cost.
    """
    n_partitions, n_reaches, count = costs.shape
    choices = np.zeros(costs.shape, np.int64)
    choices[0] = np.arange(n_reaches)[:, None]
    best = costs[0]
    for partition in range(1, n_partitions):
        options = [
            costs[partition, : total + 1] + best[total::-1]
            for total in range(n_reaches)
        ]
        choices[partition] = [option.argmin(axis=0) for option in options]
        best = np.array([option.min(axis=0) for option in options])
    reaches = np.zeros((n_partitions, count), np.int64)
    for partition in reversed(range(n_partitions)):
        reaches[partition] = choices[
            partition, n_reaches - 1 - reaches.sum(axis=0), np.arange(count)
        ]
    return reaches, best[-1]


def _estimate_threshold_costs(width: int, candidates: np.ndarray) -> np.ndarray:
    """Turn `candidates[distance, fingerprint]` of a partition of `width` bits into the cost of each reach."""
    probes = np.array(
        [[float(math.comb(width, distance))] for distance in range(len(candidates))]
    )
    return np.cumsum(
        np.pad(candidates + _CANDIDATES_PER_PROBE * probes, ((1, 0), (0, 0))), axis=0
    )


def choose_partition_count(count: float, max_distance: int) -> int:
    """Return how many partitions suit so many fingerprints: the more there are, the fewer and wider."""

    def even_costs(width: int) -> np.ndarray:
        candidates = [
            [count * math.comb(width, distance) / 2**width]
            for distance in range(max_distance + 1)
        ]
        return _estimate_threshold_costs(width, np.array(candidates))

    def cost(n_partitions: int) -> float:
        return allocate_thresholds(
            np.array(
                [
                    even_costs(len(bits))
                    for bits in np.array_split(range(FINGERPRINT_BITS), n_partitions)
                ]
            )
        )[1][0]

    return min(range(1, max_distance + 2), key=cost)


@dataclass(frozen=True)
class BitPartition:
    """Some bits, in `groups` small enough for a histogram.

    `shares[g][d, v]` is the share of all fingerprints whose group g lies at distance d from the value v.
    """

    groups: list[list[int]]
    shares: list[np.ndarray]

    @property
    def places(self) -> list[int]:
        return [place for group in self.groups for place in group]

    def costs(self, bits: np.ndarray, count: float) -> np.ndarray:
        """Estimate the cost of each reach for some fingerprints, taking the groups as independent."""
        joint, *others = (
            table[:, _project_bits(bits, group)]
            for table, group in zip(self.shares, self.groups)
        )
        for other in others:
            joint = np.array(
                [
                    (joint[: total + 1] * other[total::-1]).sum(axis=0)
                    for total in range(len(joint))
                ]
            )
        return _estimate_threshold_costs(len(self.places), count * joint)

    def masks(self, n_bits: int) -> np.ndarray:
        """Return every mask of so many of the partition's bits."""
        masks = [
            sum(1 << place for place in chosen)
            for chosen in combinations(self.places, n_bits)
        ]
        return np.array(masks, np.uint64).view(np.int64)


def _compute_distance_distribution(
    shares: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    table = np.zeros((max_distance + 1, 1 << width), np.float32)
    table[0] = shares[: 1 << width]
    for place in range(width):
        table[1:] += table[:-1, np.arange(1 << width) ^ (1 << place)]
    return table


def plan_partitions(
    fingerprints: DataFrame, max_distance: int, n_partitions: int | None = None
) -> tuple[list[BitPartition], float]:
    """Return partitions fitted to all fingerprints, and the number of those. The statistics have a fixed size."""
    together = _aggregate_counts(
        fingerprints, _count_bit_pairs, (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
    )
    count = max(together[FINGERPRINT_BITS, FINGERPRINT_BITS], 1.0)
    places = group_bits(
        together[:FINGERPRINT_BITS, :FINGERPRINT_BITS],
        count,
        n_partitions or choose_partition_count(count, max_distance),
    )
    layout = [
        [bits[at : at + _HISTOGRAM_BITS] for at in range(0, len(bits), _HISTOGRAM_BITS)]
        for bits in places
    ]
    groups = [group for partition in layout for group in partition]
    histograms = _aggregate_counts(
        fingerprints,
        partial(_count_values, groups),
        (len(groups), 1 << _HISTOGRAM_BITS),
    )
    tables = (
        _compute_distance_distribution(seen / count, len(group), max_distance)
        for seen, group in zip(histograms, groups)
    )
    return [
        BitPartition(partition, [next(tables) for _ in partition])
        for partition in layout
    ], count


def _generate_signatures(
    partitions: Sequence[BitPartition], count: float, rows: Batches
) -> Batches:
    """File each fingerprint under its own bits in every partition, and probe all values within its reaches."""

    def entries(
        number: int, is_probe: bool, fingerprints: np.ndarray, flips: np.ndarray
    ) -> pa.RecordBatch:
        own = fingerprints & partitions[number].masks(len(partitions[number].places))
        signatures = (own[:, None] ^ flips).ravel()
        return pa.record_batch(
            {
                "part": np.full(len(signatures), number, np.int8),
                "signature": signatures,
                "is_probe": np.full(len(signatures), is_probe),
                "fingerprint": np.repeat(fingerprints, len(flips)),
            }
        )

    for batch in rows:
        fingerprints = batch[0].to_numpy()
        bits = _to_bit_matrix(fingerprints)
        reaches, _ = allocate_thresholds(
            np.array([partition.costs(bits, count) for partition in partitions])
        )
        for number, (partition, reach) in enumerate(zip(partitions, reaches)):
            yield entries(number, False, fingerprints, partition.masks(0))
            for distance in range(reach.max(initial=0)):
                flips, probing = (
                    partition.masks(distance),
                    fingerprints[reach > distance],
                )
                for part in slice_by_weight(
                    np.full(len(probing), len(flips)), _ROWS_PER_BATCH
                ):
                    yield entries(number, True, probing[part], flips)


def _build_join_cells(
    entries: DataFrame, cell_size: int, workspace: Workspace
) -> DataFrame:
    """Gather the `probes` and `members` of each signature, cutting a crowded one into a grid of cells."""

    def strips(side: Column) -> Column:
        return F.ceil(F.count_if(side) / cell_size)

    is_probe = F.col("is_probe")
    grids = entries.groupBy("part", "signature").agg(
        strips(is_probe).alias("rows"), strips(~is_probe).alias("columns")
    )
    crowded = workspace.materialize(grids.filter("rows > 1 OR columns > 1"))
    own = F.coalesce(
        F.when(is_probe, F.col("rows")).otherwise(F.col("columns")), F.lit(1)
    )
    other = F.greatest(
        F.when(is_probe, F.col("columns")).otherwise(F.col("rows")), F.lit(1)
    )
    spread = salted_left_join(entries, crowded, ["part", "signature"]).withColumns(
        {
            "own": F.pmod(F.xxhash64("fingerprint"), own),
            "other": F.explode(F.sequence(F.lit(0), other - 1)),
        }
    )
    row = F.when(is_probe, F.col("own")).otherwise(F.col("other"))
    column = F.when(is_probe, F.col("other")).otherwise(F.col("own"))
    cells = spread.groupBy(
        "part", "signature", row.alias("row"), column.alias("column")
    ).agg(
        F.collect_list(F.when(is_probe, F.col("fingerprint"))).alias("probes"),
        F.collect_list(F.when(~is_probe, F.col("fingerprint"))).alias("members"),
    )
    return cells.filter(F.array_max("probes") > F.array_min("members")).select(
        "probes", "members"
    )


def _verify_candidates(max_distance: int, cells: Batches) -> Batches:
    """Yield the links from each probe to the smaller members of its cell; the larger ones find it themselves."""
    for batch in cells:
        probes = batch["probes"].flatten().to_numpy()
        members = batch["members"].values.to_numpy()
        cell = lengths_to_group_ids(batch["probes"].value_lengths().to_numpy())
        firsts = batch["members"].offsets.to_numpy()[cell]
        counts = batch["members"].value_lengths().to_numpy()[cell]
        for part in slice_by_weight(counts, _ROWS_PER_BATCH):
            left = np.repeat(probes[part], counts[part])
            right = members[concat_ranges(firsts[part], counts[part])]
            linked = (left > right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            yield pa.record_batch({"node": left[linked], "root": right[linked]})


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    workspace: Workspace,
    n_partitions: int | None = None,
    cell_size: int = 2048,
) -> DataFrame:
    """Return edges that connect exactly those distinct fingerprints which a chain of links connects.

    Tasks reduce the links that they verify to spanning stars, so a cluster's pairs are never written out.

    Args:
        fingerprints: one bigint column without repeats. It is read three times.
        n_partitions: by default chosen from the number of fingerprints. Like `cell_size`, the number of probes
            and of members that a task compares at once, it changes the work but not the result.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BITS - 1}.")
    signatures = partial(
        _generate_signatures, *plan_partitions(fingerprints, max_distance, n_partitions)
    )
    columns = "part tinyint, signature bigint, is_probe boolean, fingerprint bigint"
    cells = _build_join_cells(
        workspace.materialize(fingerprints.mapInArrow(signatures, columns)),
        cell_size,
        workspace,
    )
    return cells.mapInArrow(
        lambda batches: thin_out(_verify_candidates(max_distance, batches)), EDGE_SCHEMA
    )
