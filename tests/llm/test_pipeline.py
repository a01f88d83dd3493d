from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeflux.llm import corpus, queries
from lakeflux.llm.token_files import read_tokens
from tests.helpers import collect_sorted
from tests.llm.samples import EDGE_CASE_ROWS, generate_text


def ids_of(docs):
    return Counter(doc_id for (doc_id,) in collect_sorted(docs, "doc_id"))


def test_each_stage_transforms_previous_stage_output(spark, workspace, sample_corpus):
    tables = [corpus.load(spark, sample_corpus, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(workspace.materialize(stage(spark, tables[-1], sample_corpus)))
    raw, filtered, deduped, clean, mixed, written = map(ids_of, tables)
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])

    assert (
        raw
        > filtered
        == ids_of(queries.quality_scores(spark, sample_corpus).filter("predicted = 1"))
    )
    assert filtered > deduped and tables[2].select("text").distinct().count() == len(
        deduped
    )
    assert (
        deduped
        > clean
        == deduped
        - ids_of(queries.benchmark_overlap(spark, sample_corpus).filter("contaminated"))
    )
    assert mixed.keys() < clean.keys() and set(mixed.values()) == {1, 2}
    assert written == mixed


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, documents, sample_corpus, stage
):
    null_columns = dict.fromkeys(
        ["lang", "source", "domain", "document", "epoch"], F.lit(None).cast("string")
    )
    docs = documents(
        [
            *EDGE_CASE_ROWS,
            (5001, generate_text(1, 100_000)),
            (5002, generate_text(2, 80)),
        ]
    ).withColumns(null_columns)
    result = stage(spark, docs, sample_corpus)
    if stage is corpus_pipeline.write_token_files:
        assert ids_of(result) == ids_of(docs)
    else:
        assert result.dtypes == docs.dtypes
        assert set() < set(collect_sorted(result)) <= set(collect_sorted(docs))


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, documents, tmp_path, monkeypatch
):
    documents((n, generate_text(n, 20)) for n in range(4)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    calls, output_dir = [], f"{tmp_path}/out [1]"

    def stable_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id > 0")

    def flaky_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(
            "doc_id > 1"
            if calls.count("second") > 1
            else "assert_true(doc_id < 3, 'lost') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", stable_stage), ("second", flaky_stage), corpus_pipeline.STAGES[-1]],
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.publish(spark, str(tmp_path), output_dir)
    tokens_path = corpus_pipeline.publish(spark, str(tmp_path), output_dir)
    assert ids_of(read_tokens(spark, tokens_path)) == {2: 1, 3: 1}
    assert corpus_pipeline.publish(spark, str(tmp_path), output_dir) == tokens_path
    assert calls == ["first", "second", "second"]
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.publish(spark, f"{tmp_path}/other", output_dir)


def test_handles_empty_corpus(spark, frame, tmp_path):
    for table, schema in corpus.TABLE_SCHEMAS.items():
        frame(schema).write.parquet(f"{tmp_path}/{table}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
