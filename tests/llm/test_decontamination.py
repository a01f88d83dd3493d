import random
import re

import duckdb
import pytest

from lakeflux import storage
from lakeflux.llm import queries, queries_sql
from lakeflux.llm.decontamination import measure_contamination, decontaminate
from lakeflux.llm.positional_index import PositionalIndex
from tests.helpers import sort_rows, rows_moved, collect_sorted
from tests.llm.samples import EDGE_CASE_ROWS, lower_ascii, generate_text

ITEM_SCHEMA = "item_id bigint, text string"
REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def match_end(words, start, window, slop):
    """Return the exclusive end index of the shortest match of `window` at `start`, or None if there is no match."""
    n_matched = 0
    for i in range(
        start,
        min(start + len(window) + slop, len(words)) if words[start] == window[0] else 0,
    ):
        n_matched += words[i] == window[n_matched]
        if n_matched == len(window):
            return i + 1
    return None


def brute_force_contamination(rows, items, width, slop):
    tokenized_items = [
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ]
    windows = [
        (n, words[i : i + width])
        for n, words in tokenized_items
        for i in range(max(len(words) - width + 1, 1))
    ]
    for doc_id, text in rows:
        words, hits, item_ids = tokenize(text), set(), set()
        for start in range(len(words)):
            for item_id, window in windows:
                if end := match_end(words, start, window, slop):
                    hits.update(range(start, end))
                    item_ids.add(item_id)
        yield doc_id, len(words), len(hits), sorted(item_ids - {None}), bool(
            hits
        ) and 20 * len(hits) >= len(words)


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_matches_across_segments_and_blocks(
    documents, frame, workspace, slop
):
    rng = random.Random(slop)
    rows = [(n, " ".join(rng.choices("abcdE", k=rng.randrange(40)))) for n in range(60)]
    items = [
        (n, "-".join(rng.choices("abcDez", k=rng.randrange(2, 9)))) for n in range(14)
    ]
    index = PositionalIndex.build(documents(rows), workspace, segment_bytes=300)
    report = measure_contamination(
        index, frame(ITEM_SCHEMA, *items), window=4, slop=slop
    )
    assert collect_sorted(report, *REPORT_COLUMNS) == sort_rows(
        brute_force_contamination(rows, items, 4, 0)
    )
    expected_near = [
        (doc_id, n_near, suspect)
        for doc_id, _, n_near, _, suspect in brute_force_contamination(
            rows, items, 4, slop
        )
    ]
    assert collect_sorted(report, "doc_id", "n_near", "suspect") == sort_rows(
        expected_near
    )
    matches = collect_sorted(index.search(frame(ITEM_SCHEMA, *items), 4, slop))
    assert (
        collect_sorted(
            index.search(frame(ITEM_SCHEMA, *items), 4, slop, block_bytes=50)
        )
        == matches
    )
    assert {exact for _, _, _, exact, _, _ in matches} == {True, not slop}


def test_searching_reloaded_index_does_not_shuffle_posting_lists(
    spark, documents, frame, workspace
):
    PositionalIndex.build(
        documents((n, generate_text(n, 50)) for n in range(40)),
        workspace,
        "index",
        segment_bytes=1000,
    )
    index = PositionalIndex(
        spark.read.parquet(storage.escape_glob(workspace.path("index"))), workspace
    )
    with rows_moved(spark) as metrics:
        matches = collect_sorted(
            index.search(frame(ITEM_SCHEMA, (1, generate_text(7, 50))), window=13),
            "item_id",
            "start",
            "end",
        )
    assert matches == [(1, 0, 50)]
    assert metrics["shuffled"] <= 1


def test_handles_segment_without_words(documents, frame, workspace):
    report = measure_contamination(
        PositionalIndex.build(documents([(1, None), (2, "...")]), workspace),
        frame(ITEM_SCHEMA, (1, "a")),
    )
    assert collect_sorted(report, *REPORT_COLUMNS) == [
        (1, 0, 0, [], False),
        (2, 0, 0, [], False),
    ]


def test_handles_edge_case_documents_and_benchmark_items(documents, frame, workspace):
    passage = " ".join(f"w{n}" for n in range(13))
    rows = [
        (1, f"{generate_text(1, 247)} {passage.upper()}"),
        (2, f"{generate_text(2, 248)} {passage}"),
        (3, passage[:20]),
        (4, passage[20:]),
        (5, f"{generate_text(5, 60_000)} {passage}"),
        *EDGE_CASE_ROWS,
    ]
    items = [
        (1, passage),
        (1, passage),
        (2, None),
        (3, "..."),
        (None, "one"),
        (10, "ärger"),
        (9, "Ärger Ärger"),
    ]
    expected = list(brute_force_contamination(rows, items, 13, 0))
    report = measure_contamination(
        PositionalIndex.build(documents(rows), workspace), frame(ITEM_SCHEMA, *items)
    )
    assert collect_sorted(report, *REPORT_COLUMNS) == sort_rows(expected)
    assert [row[0] for row in expected if row[-1]] == [1, 904, 905]
    clean_df = decontaminate(documents(rows), frame(ITEM_SCHEMA, *items), workspace)
    assert collect_sorted(clean_df) == collect_sorted(
        documents(row for row in rows if row[0] not in (1, 904, 905))
    )


def test_handles_empty_inputs(documents, frame, workspace):
    assert decontaminate(
        documents([]), frame(ITEM_SCHEMA, (1, "a b")), workspace
    ).isEmpty()
    assert decontaminate(
        documents(EDGE_CASE_ROWS), frame(ITEM_SCHEMA), workspace
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        decontaminate(
            documents([(1, None), (2, "")]), frame(ITEM_SCHEMA, (1, "?")), workspace
        ).count()
        == 2
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_corpus):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_corpus}/{table}.parquet'"
            )
        expected = connection.execute(queries_sql.EXACT_BENCHMARK_OVERLAP).fetchall()
    assert any(row[-1] for row in expected)
    assert collect_sorted(
        queries.benchmark_overlap(spark, sample_corpus).drop("n_near", "suspect")
    ) == sort_rows(expected)
