import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeflux.llm import corpus, queries
from lakeflux.llm.arrays import lengths_to_bounds
from lakeflux.llm.language_id import fit_language_model, identify_languages
from lakeflux.llm.viterbi import viterbi_decode
from tests.helpers import collect_sorted
from tests.llm.samples import EDGE_CASE_ROWS, generate_text

# Synthetic languages: two in Latin script and one in Cyrillic.
SYLLABLES = {
    "soft": ("la", "mi", "no", "ele", "ua"),
    "hard": ("krz", "tsch", "ük", "pf", "or"),
    "east": ("да", "ни", "ско", "ер"),
}


def generate_language_text(language, seed, n_words):
    return generate_text(seed, n_words, SYLLABLES[language]).rstrip(".,")


@pytest.fixture(scope="module")
def model(frame):
    examples = [
        (generate_language_text(language, seed, 200), language)
        for language in SYLLABLES
        for seed in range(5)
    ]
    edge_cases = [
        (None, "soft"),
        (generate_language_text("hard", 9, 900), None),
        ("123", "digits"),
    ]
    return fit_language_model(frame("text string, lang string", *examples, *edge_cases))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(0, 700), max_size=4),
    st.integers(1, 4),
    st.sampled_from([0, 7, 60, 5000]),
    st.integers(0),
)
def test_viterbi_path_score_matches_sequential_reference(
    lengths, n_labels, penalty, seed
):
    bounds = lengths_to_bounds(np.array(lengths, int))
    scores = np.random.default_rng(seed).integers(
        -9, 1, (n_labels, bounds[-1]), np.int32
    )
    starts, labels = viterbi_decode(scores, bounds, penalty)
    path = np.repeat(labels, np.diff([*starts, bounds[-1]]).astype(int))
    for start, end in zip(bounds, bounds[1:]):
        best_scores = np.zeros(n_labels)
        for step_scores in scores[:, start:end].T:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + step_scores
            )
        n_switches = np.count_nonzero(np.diff(path[start:end]))
        assert (
            scores[path[start:end], np.arange(start, end)].sum() - penalty * n_switches
            == best_scores.max()
        )


def test_labels_each_span_of_mixed_language_text(documents, model):
    parts = [
        ("soft", generate_language_text("soft", 50, 40)),
        ("hard", generate_language_text("hard", 51, 12).upper()),
        ("east", "дани"),
    ]
    text = "😀 " + " — ".join(part for _, part in parts) + "!"
    [row] = identify_languages(documents([(1, text)]), model).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert row.lang_pred == "soft" and 0.5 < row.score < 0.9


def test_loanword_starts_new_span_only_with_low_switch_penalty(documents, model):
    docs = documents(
        [
            (
                1,
                f"{generate_language_text('soft', 1, 20)} krztschük {generate_language_text('soft', 2, 20)}",
            )
        ]
    )
    assert len(identify_languages(docs, model).first().spans) == 1
    assert len(identify_languages(docs, model, switch_penalty=1).first().spans) == 3


def test_handles_edge_cases_and_long_documents(documents, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_language_text("hard", 1, 150_000)),
        (2, "λόγος"),
        (3, "\u093e\u0301"),
    ]
    predictions = identify_languages(documents(rows), model).collect()
    assert set(model.languages) == set(SYLLABLES)
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(predictions, rows):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert predictions[-3].lang_pred == "hard" and predictions[
        -2
    ].score == pytest.approx(1 / 3)


def test_handles_empty_inputs(documents, frame, model):
    assert identify_languages(documents([]), model).isEmpty()
    untrained_model = fit_language_model(frame("text string, lang string"))
    assert collect_sorted(
        identify_languages(documents([(1, "words")]), untrained_model)
    ) == [(1, "und", 0.0, [])]


def test_document_languages_is_accurate_on_held_out_documents(spark, sample_corpus):
    labels_df = corpus.load(spark, sample_corpus, "documents").select("doc_id", "lang")
    eval_pdf = (
        queries.document_languages(spark, sample_corpus)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (eval_pdf.lang_pred == eval_pdf.lang).mean() > 0.97
