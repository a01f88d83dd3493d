import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeflux.llm import components, queries
from lakeflux.llm.components import EDGE_SCHEMA, connected_components
from lakeflux.llm.hamming_join import (
    allocate_thresholds,
    choose_partition_count,
    group_bits,
    plan_partitions,
    find_spanning_edges,
)
from lakeflux.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_simhashes,
)
from lakeflux.session import session_settings
from tests.helpers import sort_rows, collect_sorted
from tests.llm.samples import EDGE_CASE_ROWS, lower_ascii, generate_text, split_words


def simhash(text, width=3):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_clusters(fingerprints, max_distance):
    """Return the lowest index in each fingerprint's connected component, linking pairs within `max_distance` bits."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def clustered_fingerprints(seed):
    """Generate chains of near-duplicate fingerprints, most of which share their upper 24 bits."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(rng.choice([40, 40, 64])) for _ in range(250)]
    for _ in range(450):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted({value - 2**63 for value in fingerprints})


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text("aAbÉé  \n\t\u00a0", max_size=30), min_size=1, max_size=4),
    st.integers(1, 4),
)
def test_fingerprints_match_reference_simhash(texts, width):
    assert compute_simhashes(pa.array(texts), width).view(np.uint64).tolist() == [
        simhash(text, width) for text in texts
    ]


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = np.random.default_rng(1).random((3, 5, 40)).cumsum(axis=1)
    thresholds, min_costs = allocate_thresholds(costs)
    candidates = [
        candidate for candidate in product(range(5), repeat=3) if sum(candidate) == 4
    ]
    assert (thresholds.sum(axis=0) == 4).all()
    assert min_costs == pytest.approx(
        np.min(
            [costs[range(3), candidate].sum(axis=0) for candidate in candidates], axis=0
        )
    )
    assert min_costs == pytest.approx(
        np.take_along_axis(costs, thresholds[:, None], 1).sum(axis=(0, 1))
    )


def test_correlated_bits_share_a_partition_and_large_corpora_use_wider_partitions():
    bits = np.random.default_rng(2).integers(0, 2, (3000, 64)).astype(float)
    bits[:, 4::4] = bits[:, :1]
    assert sorted(group_bits(bits.T @ bits, len(bits), 4)[0]) == list(range(0, 64, 4))
    assert (choose_partition_count(1e4, 3), choose_partition_count(3e10, 3)) == (4, 2)


def test_threshold_allocation_skips_partition_of_constant_bits(spark):
    fingerprints = np.random.default_rng(3).integers(0, 2**48, 5000)
    partitions, count = plan_partitions(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 3, 4
    )
    bits = fingerprints[:, None] >> np.arange(64) & 1
    thresholds, _ = allocate_thresholds(
        np.array([partition.costs(bits, count) for partition in partitions])
    )
    assert sorted(partitions[0].places) == list(range(48, 64))
    assert not thresholds[0].any() and (thresholds.max(axis=0) == 2).all()


@pytest.mark.parametrize(
    "distance, n_partitions, cell_size", [(3, None, 2048), (3, 2, 3), (5, 3, 10)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    frame, workspace, distance, n_partitions, cell_size
):
    fingerprints = clustered_fingerprints(distance)
    df = frame("fingerprint bigint", *zip(fingerprints))
    roots_df = connected_components(
        find_spanning_edges(df, distance, workspace, n_partitions, cell_size), workspace
    )
    expected = [
        (value, fingerprints[label])
        for value, label in zip(
            fingerprints, brute_force_clusters(fingerprints, distance)
        )
    ]
    assert collect_sorted(roots_df) == sort_rows(
        (value, root) for value, root in expected if value != root
    )


def test_connected_components_merges_chain_and_star_split_across_tasks(
    spark, frame, workspace, monkeypatch
):
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 8)
    chain = random.Random(4).sample(range(120), 120)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, n) for n in range(500, 700)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        roots = collect_sorted(
            connected_components(frame(EDGE_SCHEMA, *edges), workspace)
        )
    assert roots == sort_rows(
        [(n, 0) for n in range(1, 120)] + [(n, 500) for n in (*range(501, 700), 999)]
    )


def test_handles_edge_cases_and_long_documents(documents, workspace):
    long_text = generate_text(1, 150_000)
    rows = [
        (2, long_text),
        (1, f"{long_text.upper()} more"),
        (None, "one"),
        *EDGE_CASE_ROWS,
    ]
    groups_df = find_near_duplicates(documents(rows), workspace)
    assert sort_rows(
        (n, value % 2**64)
        for n, value in collect_sorted(groups_df, "doc_id", "fingerprint")
    ) == sort_rows((n, simhash(text)) for n, text in rows)
    duplicates = collect_sorted(
        groups_df.filter("NOT is_first"), "doc_id", "component_id"
    )
    assert duplicates == [(2, 1), (902, 901), (903, 901), (None, 901), (None, 904)]
    dropped_rows = [(2, long_text), (None, "one"), (None, None), *EDGE_CASE_ROWS[1:3]]
    assert collect_sorted(
        drop_near_duplicates(documents(rows), workspace)
    ) == collect_sorted(documents(set(rows) - set(dropped_rows)))


def test_handles_empty_input(documents, workspace):
    assert drop_near_duplicates(documents([]), workspace).isEmpty()


def test_near_duplicate_groups_match_brute_force_on_sample_corpus(
    spark, sample_corpus, sample_texts
):
    ids = [doc_id for doc_id, _ in sample_texts]
    fingerprints = [simhash(text) for _, text in sample_texts]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        (ids[i] for i in brute_force_clusters(fingerprints, 3)),
    )
    assert collect_sorted(
        queries.near_duplicate_groups(spark, sample_corpus)
    ) == sort_rows(expected)
