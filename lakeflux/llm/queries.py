"""Predefined jobs that each run one operator over the full corpus in a directory; see `corpus`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux.llm import corpus
from lakeflux.llm.corpus import held_out, load, create_workspace
from lakeflux.llm.decontamination import measure_contamination
from lakeflux.llm.language_id import fit_language_model, identify_languages
from lakeflux.llm.mixing import sample_mixture
from lakeflux.llm.positional_index import PositionalIndex
from lakeflux.llm.quality_classifier import extract_document_features, fit_quality_model
from lakeflux.llm.quality_rules import BASE_POLICY, MULTILINGUAL_POLICY, Ledger
from lakeflux.llm.repeats import remove_repeats
from lakeflux.llm.simhash import find_near_duplicates
from lakeflux.llm.token_counts import count_tokens
from lakeflux.llm.token_files import read_tokens, write_tokens
from lakeflux.llm.word_lists import find_suspect_words


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and summarize the result for each document."""
    deduped = remove_repeats(
        load(spark, data_dir, "documents"),
        create_workspace(spark, "repeats"),
        min_bytes=400,
    )
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        load(spark, data_dir, "documents"), corpus.get_tokenizer_path()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > corpus.CONTEXT_TOKENS)


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mixture weighted by domain, language and source, with one row per draw."""
    docs = load(spark, data_dir, "documents").withColumn("domain", corpus.domain())
    sampled = sample_mixture(docs, corpus.MIXTURE, create_workspace(spark, "mix"))
    return sampled.select(
        "doc_id", "epoch", "domain", "lang", "source", "n_tokens", "draw"
    )


def _build_rule_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    docs = load(spark, data_dir, "documents")
    suspect_words = find_suspect_words(
        docs, corpus.load_toxicity_labels(spark, data_dir)
    )
    return Ledger.build(
        docs,
        create_workspace(spark, "rules").path("ledger"),
        suspect_words=suspect_words,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record all quality rule results in a ledger and apply the current policy to each document."""
    ledger = _build_rule_ledger(spark, data_dir)
    return ledger.apply(MULTILINGUAL_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        ledger.fails(BASE_POLICY).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each rule in the current policy rejects and what disabling it would recover."""
    return _build_rule_ledger(spark, data_dir).ablations(MULTILINGUAL_POLICY)


def round_trip_tokens(docs: DataFrame) -> DataFrame:
    """Write documents to token files, read them back, and return each document's offset, length and checksum."""
    workspace = create_workspace(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        workspace.path("shards"),
        corpus.get_tokenizer_path(),
        corpus.EOS_TOKEN_ID,
        workspace,
    )
    stored = read_tokens(docs.sparkSession, workspace.path("shards"))
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files and read it back."""
    return round_trip_tokens(load(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the training labels and score every document."""
    features = create_workspace(spark, "quality").materialize(
        extract_document_features(load(spark, data_dir, "documents"))
    )
    model = fit_quality_model(features, corpus.load_quality_labels(spark, data_dir))
    scored = features.select(
        "doc_id", held_out(), model.score_features().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus and report each document's word 13-gram overlap with the benchmark.

    `n_near` and `suspect` also include matches with one or two inserted words.
    """
    index = PositionalIndex.build(
        load(spark, data_dir, "documents"), create_workspace(spark, "index")
    )
    report = measure_contamination(
        index, load(spark, data_dir, "benchmark"), window=13, slop=2, min_percent=5
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    digest = F.sha2(item_ids_csv, 256).alias("items_sha256")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest,
        "contaminated",
        "n_near",
        "suspect",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language ID model on the training split and identify the languages of every document."""
    docs = load(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out(), "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints (3-word shingles) are within Hamming distance 3."""
    docs = load(spark, data_dir, "documents")
    clusters = find_near_duplicates(
        docs, create_workspace(spark, "simhash"), shingle_words=3, max_distance=3
    )
    return clusters.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )
