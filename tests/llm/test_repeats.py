import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeflux.llm import queries, repeats
from lakeflux.llm.arrays import lengths_to_bounds, concat_ranges
from lakeflux.llm.repeats import remove_repeats
from lakeflux.llm.suffix_order import join_texts, sorted_suffixes
from lakeflux.session import session_settings
from tests.helpers import sort_rows, collect_sorted
from tests.llm.samples import EDGE_CASE_ROWS, generate_text


def brute_force_remove_repeats(rows, min_length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(body[i : i + min_length])
        for _, body in encoded
        for i in range(len(body) - min_length + 1)
    )
    for doc_id, body in encoded:
        mask = bytearray(len(body))
        for i in range(len(body) - min_length + 1):
            if counts[hash(body[i : i + min_length])] > 1:
                mask[i : i + min_length] = b"x" * min_length
        spans = [run.span() for run in re.finditer(b"x+", mask)]
        yield doc_id, len(body), mask.count(b"x"), spans, bytes(
            b for b, removed in zip(body, mask) if not removed
        )


def assert_matches_brute_force(documents, workspace, rows, min_length, **options):
    result_rows = remove_repeats(
        documents(rows), workspace, min_length, **options
    ).collect()
    actual = [
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_remove_repeats(rows, min_length))


PASSAGES = st.sampled_from(
    [
        b"",
        b"\0",
        b"a" * 50,
        b"ab" * 40,
        *(generate_text(seed, 25).encode() for seed in range(3)),
    ]
)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(PASSAGES | st.binary(max_size=3), max_size=6).map(b"".join),
        min_size=1,
        max_size=5,
    )
)
def test_sorted_suffixes_matches_naive_sort(texts):
    lengths = np.array([len(text) for text in texts])
    symbols, starts = join_texts(
        np.frombuffer(b"".join(texts), np.uint8), lengths_to_bounds(lengths)
    )
    positions = concat_ranges(starts, lengths)
    symbol_bytes = symbols.astype(">u2").tobytes()
    assert list(sorted_suffixes(symbols, positions)) == sorted(
        positions, key=lambda pos: symbol_bytes[2 * pos :]
    )


def test_adjacent_suffixes_are_compared_bytewise_on_hash_collision(monkeypatch):
    symbols, starts = join_texts(
        np.frombuffer(b"abcdXabcdYabce", np.uint8), np.array([0, 14])
    )
    suffixes = sorted_suffixes(symbols, starts + np.arange(11))
    monkeypatch.setattr(
        repeats, "rolling_hashes", lambda values, width: np.zeros(len(values))
    )
    assert set(
        repeats._find_suffixes_with_shared_prefix(symbols, suffixes, 4) - starts
    ) == {0, 5}


def test_removes_repeats_at_threshold_within_documents_and_in_edge_cases(
    documents, workspace
):
    passage = generate_text(1, 200)
    other_passage = generate_text(2, 200)
    rows = [
        (1, f"A{passage[:400]}B{other_passage[:399]}C"),
        (2, f"D{passage[:400]}E{other_passage[:399]}F"),
        (3, "x" * 400),
        (4, "y" * 401),
        (5, generate_text(5, 40) + "é¡" * 700 + generate_text(6, 40)),
        (6, generate_text(7, 100)[:250]),
        (7, generate_text(7, 100)[250:]),
        (8, generate_text(7, 100)[:600]),
        (
            9,
            generate_text(9, 50_000)
            + passage[500:1000]
            + generate_text(10, 20)
            + passage[500:1000],
        ),
        *EDGE_CASE_ROWS,
    ]
    assert_matches_brute_force(documents, workspace, rows, 400)


def test_passage_repeated_in_many_contexts_is_split_across_shards(documents, workspace):
    passage = generate_text(1, 30)
    rows = [
        (
            n,
            f"{generate_text(n, 12)}{passage[n % 7 : 40 + n]}{generate_text(-n - 500, 12)}",
        )
        for n in range(2, 150)
    ]
    assert_matches_brute_force(
        documents, workspace, rows + rows[:5], 50, shard_bytes=400
    )


def test_heavily_duplicated_row_is_salted_across_partitions(documents, workspace):
    hot_text = generate_text(1, 12)
    # The salt depends on the task that reads each row, so the input must be read from files.
    docs = workspace.materialize(
        documents([(None, hot_text)] * 3000 + [(2, "short")]).repartition(4)
    )
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    # The test session has two salt values and few shuffle partitions, so both could hash to the same partition.
    with session_settings(
        docs.sparkSession, large_input_conf | {"spark.sql.shuffle.partitions": 200}
    ):
        result_rows = (
            remove_repeats(docs, workspace, 40)
            .select("doc_id", "n_removed", F.spark_partition_id())
            .collect()
        )
    assert Counter(row[:2] for row in result_rows) == {
        (None, len(hot_text)): 3000,
        (2, 0): 1,
    }
    assert (
        len({partition_id for doc_id, _, partition_id in result_rows if doc_id is None})
        > 1
    )


@pytest.mark.parametrize("length", [1, 12])
def test_matches_brute_force_on_two_letter_alphabet(documents, workspace, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(40)]
    assert_matches_brute_force(documents, workspace, [*rows, (40, "acb")], length)


def test_handles_empty_input(documents, workspace):
    assert_matches_brute_force(documents, workspace, [], 400)


def test_repeated_passages_match_brute_force_on_sample_corpus(
    spark, sample_corpus, sample_texts
):
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_removed, spans, retained_bytes in brute_force_remove_repeats(
            sample_texts, 400
        )
    ]
    assert collect_sorted(queries.repeated_passages(spark, sample_corpus)) == sort_rows(
        expected
    )
