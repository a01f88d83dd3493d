import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from lakeflux.llm import corpus, queries, stream_vbyte, tokenizer
from lakeflux.llm.token_counts import count_tokens
from lakeflux.llm.token_files import MAGIC, read_shard, read_tokens, write_tokens
from tests.helpers import sort_rows, local_path, physical_plan, collect_sorted
from tests.llm.samples import EDGE_CASE_ROWS, generate_text

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u180e\u2003\u2028\u3000aZ1.,'é。😀",
    "  ",
    "'s",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def encoder():
    return tokenizer.TextEncoder(
        Path(corpus.get_tokenizer_path()).read_bytes(), is_json=True
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_splitting_at_safe_boundaries_preserves_token_ids(encoder, library_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [list(part) for part in np.split(ids, offsets[1:-1])] == [
        library_ids(text) for text in texts
    ]
    assert list(encoder.count(pa.array(texts))) == list(np.diff(offsets))


@pytest.fixture(scope="module")
def piece_model():
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return tokenizer.TextEncoder(
        model, is_json=False
    ), sentencepiece.SentencePieceProcessor(model_proto=model)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, *"   ▁▁", "<s>"]), max_size=25).map(
            "".join
        ),
        max_size=4,
    )
)
def test_splitting_at_word_boundaries_preserves_sentencepiece_ids(piece_model, texts):
    encoder, processor = piece_model
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [list(ids[start:end]) for start, end in zip(offsets, offsets[1:])] == [
        processor.encode(text) for text in texts
    ]


def test_long_text_is_chunked_before_sentencepiece_encoding(piece_model, monkeypatch):
    encoder, processor = piece_model
    text = generate_text(3, 20_000)
    chunk_sizes = []
    call_library = encoder._call_library

    def spy_call_library(strings):
        chunk_sizes.extend(map(len, strings.to_pylist()))
        return call_library(strings)

    monkeypatch.setattr(encoder, "_call_library", spy_call_library)
    assert list(encoder.encode(pa.array([text]))[0]) == processor.encode(text)
    assert max(chunk_sizes) < 100


def test_encodes_text_exceeding_batch_and_cache_limits(
    encoder, library_ids, monkeypatch
):
    monkeypatch.setattr(tokenizer, "BATCH_BYTES", 500)
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 3000)
    text = generate_text(1, 3000) + "x" * 2000
    assert list(encoder.encode(pa.array([text]))[0]) == library_ids(text)


def test_count_tokens_handles_edge_cases_and_long_documents(documents, library_ids):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 100_000)), (2, "a<|endoftext|> b")]
    counts_df = count_tokens(documents(rows), corpus.get_tokenizer_path())
    assert collect_sorted(counts_df) == sort_rows(
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    )
    assert "Exchange" not in physical_plan(counts_df)
    assert count_tokens(documents([]), corpus.get_tokenizer_path()).isEmpty()


def test_count_tokens_supports_other_tokenizer_types(documents):
    sentencepiece_path, word_bpe_path = (
        f"{os.environ['TOKENIZER_DIR']}/{name}"
        for name in ("piece_bpe_32k.model", "word_bpe_49k.json")
    )
    encoders = {
        sentencepiece_path: sentencepiece.SentencePieceProcessor(
            sentencepiece_path
        ).encode,
        word_bpe_path: Tokenizer.from_file(word_bpe_path).encode,
    }
    for tokenizer_path, encode in encoders.items():
        expected = [
            (doc_id, len(encode(text or ""))) for doc_id, text in EDGE_CASE_ROWS
        ]
        assert collect_sorted(
            count_tokens(documents(EDGE_CASE_ROWS), tokenizer_path),
            "doc_id",
            "n_tokens",
        ) == sort_rows(expected)


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65535, 65536, 2**24 - 1, 2**24])
    )
)
def test_stream_vbyte_round_trip(values):
    assert (
        list(
            stream_vbyte.decode(
                *stream_vbyte.encode(np.array(values, np.uint32)), len(values)
            )
        )
        == values
    )


def test_stream_vbyte_layout():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert (control, data) == (bytes([0b11100100, 0]), bytes([*range(1, 12), 0, 0, 0]))


def test_shards_contain_all_rows_ordered_by_doc_id(
    spark, documents, workspace, library_ids
):
    rows = [
        *EDGE_CASE_ROWS,
        (5, generate_text(5, 130_000)),
        *((doc_id, generate_text(doc_id, 50)) for doc_id in range(40, 5, -1)),
    ]
    write_tokens(
        documents(rows),
        workspace.path("out"),
        corpus.get_tokenizer_path(),
        70_000,
        workspace,
        shard_tokens=100,
    )
    stored_rows = read_tokens(spark, workspace.path("out")).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, [*library_ids(text), 70_000]) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )

    shards = sorted(local_path(workspace.path("out")).glob("*.tokens"))
    frequencies = Counter(token for _, ids in actual for token in ids)
    ranking = np.frombuffer(
        shards[-1].read_bytes(), "<u4", len(frequencies), len(MAGIC) + 4
    )
    assert len(shards) > 1
    assert list(ranking) == sorted(
        frequencies, key=lambda token: (-frequencies[token], token)
    )


def test_detects_corrupt_shards_and_rejects_existing_output_dir(
    spark, documents, workspace
):
    output_dir = workspace.path("out")
    write_tokens(
        documents([(1, "a a")]), output_dir, corpus.get_tokenizer_path(), 2, workspace
    )
    with pytest.raises(FileExistsError):
        write_tokens(
            documents([]), output_dir, corpus.get_tokenizer_path(), 2, workspace
        )
    [shard] = local_path(output_dir).glob("*.tokens")
    # Deliberately corrupt the shard: first change a byte, then drop a block.
    shard.write_bytes(shard.read_bytes()[:-1] + b"\xff")
    with pytest.raises(ValueError, match="damaged"):
        list(read_shard(f"file:{shard}"))
    shard.write_bytes(shard.read_bytes()[: len(MAGIC) + 4 + 3 * 4])
    with pytest.raises(PythonException, match="not as long"):
        read_tokens(spark, output_dir).collect()


def test_empty_input_writes_empty_token_dataset(spark, documents, workspace):
    write_tokens(
        documents([]), workspace.path("out"), corpus.get_tokenizer_path(), 2, workspace
    )
    assert read_tokens(spark, workspace.path("out")).isEmpty()


def test_token_jobs_match_reference_on_sample_corpus(
    spark, sample_corpus, sample_texts, library_ids
):
    expected_counts, expected_files, start = [], [], 0
    for doc_id, text in sample_texts:
        ids = library_ids(text)
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
        expected_files.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert collect_sorted(queries.token_counts(spark, sample_corpus)) == sort_rows(
        expected_counts
    )
    assert collect_sorted(queries.token_files(spark, sample_corpus)) == sort_rows(
        expected_files
    )
