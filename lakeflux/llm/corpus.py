"""Training corpus tables and the configuration shared by the built-in jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux import storage
from lakeflux.llm.mixing import WILDCARD, Mixture
from lakeflux.operators.frames import create_local_df
from lakeflux.workspace import Workspace

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

TOKENIZER_FILENAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 512

# Curated sources by domain. All other sources are general web text.
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10", "src11"),
}
MIXTURE = Mixture(
    weights={
        ("web",): 0.45,
        ("books",): 0.25,
        ("news",): 0.2,
        ("forums",): 0.1,
        (WILDCARD, "en"): 3.0,
        ("web", WILDCARD, "src0"): 3.0,
    },
    max_epochs=2,
    seed=42,
)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, a file or directory with at least the columns in `TABLE_SCHEMAS[table]`."""
    return spark.read.parquet(storage.escape_glob(f"{data_dir}/{table}.parquet"))


def create_workspace(spark: SparkSession, label: str) -> Workspace:
    return Workspace(spark, label, release_shuffles=True)


def get_tokenizer_path() -> str:
    """Return the tokenizer path under the directory set by the `TOKENIZER_DIR` environment variable."""
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILENAME}"


def held_out() -> Column:
    """Flag the holdout set: a deterministic third of the documents that is excluded from model training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    ).alias("held_out")


def load_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality labels of the training split as `doc_id` and `label`."""
    return (
        load(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )


def load_toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the toxicity labels of the training split as `doc_id` and `label`. Empty if the corpus has none."""
    labels_df = (
        load(spark, data_dir, "labels")
        if storage.exists(spark, f"{data_dir}/labels.parquet")
        else None
    )
    if labels_df is None or "toxic" not in labels_df.columns:
        return create_local_df(spark, [], "doc_id bigint, label int")
    return labels_df.filter(~held_out()).select("doc_id", F.col("toxic").alias("label"))


def domain() -> Column:
    """Map a document's `source` to its domain, defaulting to "web"."""
    curated_cases = [
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAINS.items()
    ]
    return F.coalesce(*curated_cases, F.lit("web"))
