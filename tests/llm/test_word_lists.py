import string
from collections import Counter

from lakeflux.llm import corpus, queries
from lakeflux.llm.quality_rules import FULL_POLICY, MULTILINGUAL_POLICY, Ledger
from lakeflux.llm.word_lists import find_suspect_words
from tests.helpers import collect_sorted
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, split_words

LABELS = "doc_id bigint, label int"
# Synthetic abusive words used as test data.
BLOCKED_WORD_SAMPLES = ("Grümp!", "(zorv)", "grümp", "ZORV, blarg")


def test_suspect_words_match_brute_force_reference(documents, frame):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {BLOCKED_WORD_SAMPLES[doc_id % 4] if doc_id % 3 == 0 else '...'}",
        )
        for doc_id in range(90)
    ]
    rows += [*EDGE_CASE_ROWS, (91, generate_text(91, 100_000))]
    labels = {doc_id: int(doc_id % 3 == 0) for doc_id, _ in rows if doc_id is not None}
    doc_freq, abusive_doc_freq = Counter(), Counter()
    for doc_id, text in rows:
        words = {
            word.strip(string.punctuation).lower()
            for word in split_words(text)
            if doc_id is not None
        } - {""}
        doc_freq.update(words)
        abusive_doc_freq.update(words if labels.get(doc_id) else ())
    expected = sorted(
        (-count, word)
        for word, count in abusive_doc_freq.items()
        if count >= 0.7 * (doc_freq[word] + 1)
    )

    labels_df = frame(LABELS, *labels.items(), (0, 1), (None, 1), (1, None), (2, 7))
    assert find_suspect_words(documents(rows), labels_df) == [
        word for _, word in expected
    ]
    assert find_suspect_words(documents(rows), labels_df, max_words=3) == [
        "grümp",
        "zorv",
        "blarg",
    ]


def test_suspect_list_is_empty_without_words_or_abusive_examples(documents, frame):
    assert (
        find_suspect_words(
            documents(EDGE_CASE_ROWS), frame(LABELS, (901, 1), (902, 1), (903, 1))
        )
        == []
    )
    assert find_suspect_words(documents(EDGE_CASE_ROWS), frame(LABELS, (906, 0))) == []
    assert find_suspect_words(documents([]), frame(LABELS, (1, 1))) == []


def test_rejects_only_documents_with_frequent_suspect_words(documents, workspace):
    rows = [
        (1, f"{generate_text(1, 60)} Grümp, zorv!"),
        (2, f"{generate_text(2, 900)} Grümp, zorv!"),
        (3, f"{generate_text(3, 20)} zorv"),
    ]
    ledger = Ledger.build(
        documents(rows), workspace.path("ledger"), suspect_words={"grümp", "ZORV"}
    )
    assert collect_sorted(
        ledger.apply(MULTILINGUAL_POLICY).where("NOT kept"), "doc_id", "failed_rules"
    ) == [(1, ["suspect_vocabulary"])]
    assert ledger.apply(FULL_POLICY).where("NOT kept").isEmpty()


def test_quality_verdicts_does_not_require_labels(spark, documents, tmp_path):
    documents([(1, generate_text(1, 50)), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(
        queries.quality_verdicts(spark, str(tmp_path)), "doc_id", "kept"
    ) == [(1, True), (2, False)]


def test_quality_verdicts_rejects_held_out_toxic_documents(spark, large_tables):
    verdicts_df = (
        queries.quality_verdicts(spark, large_tables)
        .where(corpus.held_out())
        .where("NOT base_failed")
    )
    labeled_pdf = (
        verdicts_df.join(corpus.load(spark, large_tables, "labels"), "doc_id")
        .where("quality = 1")
        .toPandas()
    )
    pass_rates = labeled_pdf.groupby("toxic").kept.mean()
    assert pass_rates[0] > 0.99 and pass_rates[1] < 0.15
