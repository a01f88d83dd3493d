import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeflux.llm import corpus, queries
from lakeflux.llm.quality_classifier import (
    extract_document_features,
    fit_quality_model,
    fit_quality_model_from_documents,
    extract_text_features,
)
from lakeflux.llm.quality_rules import BASE_POLICY, FULL_POLICY, Ledger, Policy
from lakeflux.llm.text_stats import measure
from tests.helpers import sort_rows, physical_plan, collect_sorted
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, split_words

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_spam(seed):
    """Generate symbol-heavy, all-caps or repetitive spam, depending on the seed."""
    words = split_words(generate_text(seed, 40 + seed % 50))
    return ["### ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 30)][
        seed % 3
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aab  \n\n\r\x0bé\u00a0#😀", max_size=60), min_size=1, max_size=5)
)
def test_metrics_are_exact_and_respect_document_boundaries(texts):
    counts = measure(pa.array(texts))
    assert list(zip(*(counts[name] for name in BASE_METRICS))) == [
        brute_force_metrics(text) for text in texts
    ]
    assert list(counts["top_word_count"]) == [
        max(Counter(split_words(text)).values(), default=0) for text in texts
    ]
    assert list(counts["n_distinct_words"]) == [
        len(set(split_words(text))) for text in texts
    ]


def test_ledger_handles_edge_cases_and_long_documents(documents, workspace):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 200_000))]
    ledger = Ledger.build(documents(rows), workspace.path("ledger"))
    assert collect_sorted(ledger.rows, "doc_id", *BASE_METRICS) == sort_rows(
        (n, *brute_force_metrics(text)) for n, text in rows
    )


def test_policies_and_ablations_need_only_the_stored_ledger(
    spark, documents, workspace
):
    # The insults are synthetic test data.
    rows = [
        (1, generate_text(1, 50)),
        (2, "too short"),
        (3, generate_spam(3)),
        (4, generate_spam(5)),
        (5, f"{generate_text(5, 48)} Idiot, moron!"),
    ]
    Ledger.build(documents(rows), workspace.path("ledger"))
    ledger = Ledger(spark, workspace.path("ledger"))
    assert collect_sorted(
        ledger.apply(FULL_POLICY), "doc_id", "kept", "failed_rules"
    ) == [
        (1, True, []),
        (2, False, ["too_short"]),
        (3, False, ["many_symbols"]),
        (4, False, ["repeated_phrases", "one_word_dominates"]),
        (5, False, ["abusive"]),
    ]
    assert collect_sorted(
        ledger.apply(BASE_POLICY).where("kept"), "doc_id", "policy_version"
    ) == [(1, 1), (3, 1), (5, 1)]
    assert collect_sorted(
        ledger.ablations(FULL_POLICY).where("documents_failed > 0")
    ) == [
        ("abusive", 1, 1, 50),
        ("many_symbols", 1, 1, 43),
        ("one_word_dominates", 1, 0, 0),
        ("repeated_phrases", 1, 0, 0),
        ("too_short", 1, 1, 2),
    ]
    comparison_df = ledger.compare(BASE_POLICY, FULL_POLICY).drop("words")
    assert collect_sorted(comparison_df) == [
        (False, False, 2),
        (True, False, 2),
        (True, True, 1),
    ]
    with pytest.raises(ValueError, match="unheard_of"):
        ledger.apply(Policy(3, ("unheard_of",)))


def test_ledger_handles_empty_input(documents, workspace):
    ledger = Ledger.build(documents([]), workspace.path("ledger"))
    assert ledger.apply(FULL_POLICY).isEmpty()
    assert collect_sorted(ledger.ablations(BASE_POLICY)) == [
        ("repeated_phrases", 0, 0, 0),
        ("too_short", 0, 0, 0),
    ]


def test_scores_match_inverse_covariance_reference(documents, frame):
    texts = [
        generate_spam(n) if n % 4 == 0 else generate_text(n, 20 + n) for n in range(120)
    ]
    labels = np.array([int(n % 4 > 0) for n in range(120)])
    edge_case_labels = [(1, 1), (None, 1), (2, None), (3, 7), (5000, 0)]
    labels_df = frame(
        "doc_id bigint, label int", *enumerate(labels.tolist()), *edge_case_labels
    )
    model = fit_quality_model(
        extract_document_features(documents(enumerate(texts))),
        labels_df,
        pooling=0.2,
        shrinkage=0.1,
    )

    features = extract_text_features(pa.array(texts))
    features_by_class = [features[labels == label] for label in (0, 1)]
    pooled = sum(
        len(rows) * np.cov(rows.T, bias=True) for rows in features_by_class
    ) / len(texts)
    for rows, gaussian in zip(features_by_class, (model.bad, model.good)):
        covariance = 0.9 * (
            0.8 * np.cov(rows.T, bias=True) + 0.2 * pooled
        ) + 0.1 * np.diag(features.var(axis=0) + 1e-4)
        centred = features - rows.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        expected = (
            np.log((len(rows) + 1) / 122)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
        assert gaussian.log_density(features) == pytest.approx(expected)

    unseen_df = documents(
        [
            (1, generate_text(500, 80)),
            (1, generate_text(500, 80)),
            (2, generate_spam(501)),
            (None, generate_text(502, 60)),
        ]
    )
    filtered_df = model.keep_good(unseen_df)
    assert filtered_df.columns == unseen_df.columns and collect_sorted(
        filtered_df, "doc_id"
    ) == [(1,), (1,), (None,)]
    assert "Exchange" not in physical_plan(filtered_df)
    scores = [
        score
        for (score,) in documents([*EDGE_CASE_ROWS, (1, generate_text(1, 200_000))])
        .select(model.score_text())
        .collect()
    ]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_label_sampling_is_independent_of_row_order(documents, frame):
    docs = documents(
        (n, generate_spam(n) if n % 3 == 0 else generate_text(n, 30 + n))
        for n in range(60)
    )
    labels_df = frame(
        "doc_id bigint, label int", *[(n, int(n % 3 > 0)) for n in range(60)]
    )
    full_mean = fit_quality_model(extract_document_features(docs), labels_df).good.mean
    assert fit_quality_model_from_documents(docs, labels_df).good.mean == pytest.approx(
        full_mean
    )
    sample_means = [
        fit_quality_model_from_documents(docs, df, max_labels=30).good.mean
        for df in (labels_df, labels_df.repartition(7))
    ]
    assert sample_means[0] == pytest.approx(sample_means[1]) and sample_means[
        0
    ] != pytest.approx(full_mean)


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(904, 1), (905, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    documents, frame, labels, expected
):
    model = fit_quality_model(
        extract_document_features(documents(EDGE_CASE_ROWS)),
        frame("doc_id bigint, label int", *labels),
    )
    assert [
        score
        for (score,) in documents(EDGE_CASE_ROWS).select(model.score_text()).collect()
    ] == pytest.approx([expected] * len(EDGE_CASE_ROWS))
    assert model.keep_good(documents(EDGE_CASE_ROWS)).count() == len(EDGE_CASE_ROWS)
    assert model.keep_good(documents([])).isEmpty()


def test_quality_verdicts_match_reference_and_labels_on_sample_corpus(
    spark, sample_corpus, sample_texts
):
    verdicts_df = queries.quality_verdicts(spark, sample_corpus)
    expected_metrics = [
        (doc_id, *brute_force_metrics(text)) for doc_id, text in sample_texts
    ]
    expected = [
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in expected_metrics
    ]
    assert collect_sorted(
        verdicts_df, "doc_id", *BASE_METRICS, "base_failed"
    ) == sort_rows(expected)
    eval_pdf = verdicts_df.join(
        corpus.load(spark, sample_corpus, "labels"), "doc_id"
    ).toPandas()
    assert not eval_pdf.query("base_failed").kept.any()
    assert (
        eval_pdf.query("quality == 1 and toxic == 0 and not base_failed").kept.mean()
        > 0.98
    )
    assert eval_pdf.query("quality == 0").kept.mean() < 0.05


def test_quality_scores_are_accurate_on_held_out_documents(
    spark, sample_corpus, sample_texts
):
    scores_df = queries.quality_scores(spark, sample_corpus)
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, _ in sample_texts
    ]
    assert collect_sorted(scores_df, "doc_id", "held_out") == sort_rows(expected_split)
    eval_pdf = (
        scores_df.where("held_out")
        .join(corpus.load(spark, sample_corpus, "labels"), "doc_id")
        .toPandas()
    )
    assert (eval_pdf.predicted == eval_pdf.quality).groupby(
        eval_pdf.quality
    ).mean().min() > 0.94
