import os
from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from lakeflux.llm import corpus
from lakeflux.operators.frames import create_local_df
from tests.llm.samples import CLASHING_NAMES


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory for DataFrames of (doc_id, text) rows, with extra columns to expose name collisions."""
    schema = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *(f"`{name}` string" for name in CLASHING_NAMES),
        ]
    )
    return lambda rows: create_local_df(
        spark, [(*row, *CLASHING_NAMES) for row in rows], schema
    )


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(spark: SparkSession, sample_corpus: str) -> list[tuple]:
    return sorted(
        map(
            tuple,
            corpus.load(spark, sample_corpus, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole text directly with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(corpus.get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
