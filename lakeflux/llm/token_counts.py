"""Per-document token counts."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeflux.llm.batches import Batches, split_batches_by_bytes
from lakeflux.llm.documents import doc_id, sanitized_text
from lakeflux.llm.tokenizer import BATCH_BYTES, TextEncoder, broadcast_encoder


def _count_batch_tokens(
    worker_encoder: Callable[[], TextEncoder], docs: Batches
) -> Batches:
    for batch in split_batches_by_bytes(docs, "text", BATCH_BYTES):
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        n_tokens = worker_encoder().count(batch["text"])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
        )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for every row, in a single pass with no shuffle.

    Batches are sized by bytes rather than row count, and texts larger than a batch are split at safe
    boundaries. The Arrow function returns only counts, not token IDs. No special tokens are added, and special
    token strings within a text get the tokenizer's default handling.

    Null or empty texts have zero tokens. Rows with null or duplicate IDs each produce an output row. Other
    columns are ignored, and empty input produces empty output.
    """
    count_fn = partial(
        _count_batch_tokens, broadcast_encoder(docs.sparkSession, tokenizer_path)
    )
    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        count_fn, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
