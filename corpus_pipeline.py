"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Null and empty texts,
null or duplicate ids and empty tables are handled as documented by each stage's operator. All stages except
the last preserve their input columns, regardless of column names.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux import build_session, storage
from lakeflux.llm import corpus
from lakeflux.llm.decontamination import decontaminate
from lakeflux.llm.mixing import sample_mixture, word_count
from lakeflux.llm.outputs import OutputFolder
from lakeflux.llm.quality_classifier import fit_quality_model_from_documents
from lakeflux.llm.queries import round_trip_tokens
from lakeflux.llm.simhash import drop_near_duplicates
from lakeflux.llm.token_files import write_tokens


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If none has a training label, all are kept."""
    return fit_quality_model_from_documents(
        docs, corpus.load_quality_labels(spark, sf_dir)
    ).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        docs, corpus.create_workspace(spark, "simhash"), shingle_words=3, max_distance=3
    )


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark."""
    benchmark = corpus.load(spark, sf_dir, "benchmark")
    return decontaminate(
        docs,
        benchmark,
        corpus.create_workspace(spark, "index"),
        window=13,
        min_percent=5,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target mixture weights. Each appears zero, one or two times."""
    domain_df = docs.select(
        "doc_id",
        corpus.domain().alias("domain"),
        "lang",
        "source",
        F.struct("*").alias("document"),
    )
    sampled_df = sample_mixture(
        domain_df,
        corpus.MIXTURE,
        corpus.create_workspace(spark, "mix"),
        word_count(F.col("document.text")),
    )
    return sampled_df.select("document.*")


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token files, and read back its `doc_id`, `start`, `n_tokens` and `ids_crc32`."""
    return round_trip_tokens(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", remove_benchmark),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage to read."""
    workspace = corpus.create_workspace(spark, "pipeline")
    docs = corpus.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, sf_dir), name)
    return docs


def publish(spark: SparkSession, sf_dir: str, output_dir: str) -> str:
    """Run the pipeline in a persistent output directory, and return the path of the token files.

    Rerunning with the same directories resumes after the last completed stage.
    """
    output = OutputFolder(spark, output_dir, sf_dir)

    def write_stage(stage: Callable, docs: DataFrame, stage_dir: str) -> None:
        stage(spark, docs, sf_dir).write.parquet(stage_dir)

    *document_stages, (final_stage_name, _) = STAGES
    docs = corpus.load(spark, sf_dir, "documents")
    for name, stage in document_stages:
        docs = spark.read.parquet(
            storage.escape_glob(output.once(name, partial(write_stage, stage, docs)))
        )
    tokenizer_path = corpus.get_tokenizer_path()
    workspace = corpus.create_workspace(spark, "tokens")
    return output.once(
        final_stage_name,
        lambda stage_dir: write_tokens(
            docs, stage_dir, tokenizer_path, corpus.EOS_TOKEN_ID, workspace
        ),
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token files, and print where they are."
    )
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output",
        help="the folder for the results; give it again to resume an interrupted run",
    )
    arguments = parser.parse_args(argv)
    print(publish(build_session("corpus-pipeline"), arguments.corpus, arguments.output))


if __name__ == "__main__":
    main()
