import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lakeflux.llm import queries
from lakeflux.llm.mixing import WILDCARD, Mixture, allocate_leaf_budgets, sample_mixture
from tests.helpers import physical_plan, collect_sorted
from tests.llm.samples import CLASHING_NAMES, EDGE_CASE_ROWS, generate_text, split_words

COLUMNS = "doc_id bigint, domain string, lang string, source string, size int"


def compute_budgets(frame, leaves, mixture):
    leaves_df = frame(
        "path array<string>, tokens bigint",
        *[(list(path), tokens) for path, tokens in leaves.items()],
    )
    return {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(leaves_df, mixture).collect()
    }


def reference_budgets(leaves, weights, epochs, budget, node=()):
    """Recursively allocate a budget by weight, capping children at capacity and redistributing the excess."""
    if node in leaves:
        return {node: budget}
    capacity = defaultdict(int)
    for path, tokens in leaves.items():
        if path[: len(node)] == node:
            capacity[path[: len(node) + 1]] += tokens * epochs
    shares = {}
    while len(shares) < len(capacity):
        remaining = capacity.keys() - shares.keys()
        unit_share = (budget - sum(shares.values())) / sum(
            weights[child] for child in remaining
        )
        capped = {
            child: capacity[child]
            for child in remaining
            if unit_share * weights[child] >= capacity[child]
        }
        shares |= capped or {child: unit_share * weights[child] for child in remaining}
    subtree_budgets = [
        reference_budgets(leaves, weights, epochs, share, child)
        for child, share in shares.items()
    ]
    return {
        path: share for budgets in subtree_budgets for path, share in budgets.items()
    }


def test_shortfall_is_redistributed_to_siblings_before_ancestors(frame):
    leaves = {
        ("a", "en", "x"): 10,
        ("a", "en", "y"): 900,
        ("a", "de", "x"): 900,
        ("b", "en", "x"): 900,
    }
    leaves |= {
        ("b", "de", "x"): 5,
        ("b", "de", "y"): 15,
        ("c", "en", None): 40,
        ("d", "en", "x"): 900,
    }
    budgets = compute_budgets(
        frame,
        leaves,
        Mixture({(WILDCARD, "de"): 3, ("a", "de"): 1, ("d",): 0}, total_tokens=440),
    )
    assert [budgets.get(path) for path in leaves] == [10, 90, 100, 180, 5, 15, 40, None]


@pytest.mark.parametrize("total", [0, 9_001, 10**9])
def test_budgets_match_reference_on_random_tree(frame, total):
    rng = random.Random(total)
    leaves = {
        (rng.choice("abc"), rng.choice("de"), rng.choice("fghi")): rng.randint(1, 30)
        ** 2
        for _ in range(30)
    }
    weights = {
        path[:depth]: rng.uniform(0.1, 5) for path in leaves for depth in (1, 2, 3)
    }
    budgets = compute_budgets(
        frame, leaves, Mixture(weights, total_tokens=total, max_epochs=2)
    )
    assert budgets == pytest.approx(reference_budgets(leaves, weights, 2, total), abs=2)
    assert sum(budgets.values()) == min(total, 2 * sum(leaves.values()))


def test_each_leaf_samples_shortest_prefix_that_meets_budget(frame, workspace):
    rows = [
        (n, "web", "en", "hot" if n % 10 else "rare", 1 + n * n % 23)
        for n in range(600)
    ]
    mixture = Mixture(
        {("web", "en", "rare"): 1.5}, total_tokens=2500, max_epochs=3, seed=7
    )

    def sample_by_source(docs, mixture):
        sampled = (
            sample_mixture(docs, mixture, workspace, F.col("size"))
            .orderBy("epoch", "draw")
            .collect()
        )
        return [
            [(row.doc_id, row.n_tokens) for row in sampled if row.source == source]
            for source in ("hot", "rare")
        ]

    full_samples = sample_by_source(
        frame(COLUMNS, *rows), replace(mixture, total_tokens=10**9)
    )
    budgeted_samples = sample_by_source(frame(COLUMNS, *rows).repartition(5), mixture)
    for full_sample, prefix, budget in zip(
        full_samples, budgeted_samples, (1000, 1500)
    ):
        assert prefix == full_sample[: len(prefix)]
        assert (
            sum(size for _, size in prefix[:-1])
            < budget
            <= sum(size for _, size in prefix)
        )
    assert (
        len(full_samples[1]) == 180 and full_samples[1][:60] != full_samples[1][60:120]
    )
    assert (
        sample_by_source(frame(COLUMNS, *rows), replace(mixture, seed=8))
        != budgeted_samples
    )


def test_samples_edge_case_rows_without_python_udfs(documents, workspace):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 100_000))]
    docs = documents(rows).withColumns(
        {"source": F.lit(None).cast("string"), "epoch": F.lit("replaced")}
    )
    sampled_df = sample_mixture(
        docs,
        Mixture(levels=("a.b", "source"), total_tokens=10**9, max_epochs=2),
        workspace,
    )
    assert sampled_df.columns == [*docs.columns, "n_tokens", "draw"]
    expected = [
        (n, len(split_words(text)), epoch) for n, text in rows for epoch in (0, 1)
    ]
    assert collect_sorted(sampled_df, "doc_id", "n_tokens", "epoch") == sorted(
        expected, key=lambda row: list(map(repr, row))
    )
    assert tuple(sampled_df.first())[2:-4] == CLASHING_NAMES
    assert not any(
        keyword in physical_plan(sampled_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_handles_empty_input_and_rejects_negative_weights(frame, workspace):
    assert sample_mixture(frame(COLUMNS), Mixture(), workspace, F.col("size")).isEmpty()
    with pytest.raises(ValueError):
        Mixture({("web",): -1})


def test_training_mix_size_approximates_corpus_word_count(
    spark, sample_corpus, sample_texts
):
    mix_pdf = queries.training_mix(spark, sample_corpus).toPandas()
    last_doc_tokens = (
        mix_pdf.sort_values(["epoch", "draw"])
        .groupby(["lang", "source"])
        .n_tokens.last()
    )
    assert (
        0
        <= mix_pdf.n_tokens.sum()
        - sum(len(split_words(text)) for _, text in sample_texts)
        < last_doc_tokens.sum()
    )
    assert mix_pdf.n_tokens[
        mix_pdf.domain == "web"
    ].sum() / mix_pdf.n_tokens.sum() == pytest.approx(0.45, abs=0.03)
    assert not mix_pdf.duplicated(["doc_id", "epoch"]).any()
