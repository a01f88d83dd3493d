"""Filter rows using bitmaps that are small enough to broadcast, avoiding a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflux.functions.columns import column, quote

# Spark's bitmap aggregate holds 4 KiB per block, which caps a broadcast at 64 MiB.
_BLOCK_SHIFT = 15
_BLOCK_BITS = 1 << _BLOCK_SHIFT
_BLOCKS_PER_BROADCAST = 16_384
_BITS_PER_KEY = 32
# Reading one byte of a binary value copies the whole value, whereas an array of 64-bit words is read in place.
_BITMAP_WORDS_SQL = f"transform(sequence(1, {_BLOCK_BITS // 8}, 8), i -> bigint(conv(hex(substring(_bytes, i, 8)), 16, -10)))"


def _block_keys(bit_index: Column, group_by: Sequence[str]) -> dict[str, Column]:
    key_cols = [*map(column, group_by), F.shiftright(bit_index, _BLOCK_SHIFT)]
    return {f"_block_{index}": key_col for index, key_col in enumerate(key_cols)}


def _build_bitmap(
    rows: DataFrame, bit_index: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Build a bitmap of the `bit_index` values, with one row per group and non-empty block."""
    keys = _block_keys(bit_index, group_by)
    bitmap_agg = F.bitmap_construct_agg(bit_index % _BLOCK_BITS)
    return (
        rows.withColumns(keys)
        .groupBy(*keys)
        .agg(bitmap_agg.alias("_bytes"))
        .selectExpr(*keys, f"{_BITMAP_WORDS_SQL} AS _words")
    )


def _bitmap_join_conditions(
    bit_index: Column, group_by: Sequence[str] = ()
) -> list[Column]:
    word = F.get("_words", F.shiftright(bit_index % _BLOCK_BITS, 6).cast("int"))
    # Words are big-endian, so XOR with 56 reverses the byte order.
    bit = F.getbit(word, (bit_index % 64).cast("int").bitwiseXOR(56))
    return [
        *(
            key_col == F.col(name)
            for name, key_col in _block_keys(bit_index, group_by).items()
        ),
        bit == 1,
    ]


def prefilter_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], other_count: int
) -> DataFrame:
    """Prefilter `rows` before an exact join, keeping all rows whose key occurs in `other_df` plus a few false positives.

    `other_count` is the row count of `other_df`. The false positive rate is about 3%, and rises once that count
    exceeds 16 million. The join key columns must have the same types on both sides.
    """
    return split_by_keys(rows, other_df, keys, other_count)[0]


def split_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], other_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into the candidates that `prefilter_by_keys` keeps and the rest, which have no match in `other_df`."""
    n_blocks = min(
        other_count * _BITS_PER_KEY // _BLOCK_BITS + 1, _BLOCKS_PER_BROADCAST
    )
    bit_index = F.pmod(F.xxhash64(*map(quote, keys)), F.lit(n_blocks * _BLOCK_BITS))
    bitmap_df = F.broadcast(_build_bitmap(other_df, bit_index))
    is_set = _bitmap_join_conditions(bit_index)
    return rows.join(bitmap_df, is_set, "left_semi"), rows.join(
        bitmap_df, is_set, "left_anti"
    )


def exclude_sequence_numbers(
    rows: DataFrame, other_df: DataFrame, name: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Remove exactly the rows whose sequence number in column `name` occurs in the same group of `other_df`.

    Rows are shuffled only if the bitmap is too large to broadcast, in which case they are partitioned by block.
    """
    sequence_number = column(name)
    n_blocks = (
        other_df.select(*_block_keys(sequence_number, group_by).values())
        .distinct()
        .count()
    )
    bitmap_df = _build_bitmap(other_df, sequence_number, group_by).hint(
        "broadcast" if n_blocks <= _BLOCKS_PER_BROADCAST else "merge"
    )
    return rows.join(
        bitmap_df, _bitmap_join_conditions(sequence_number, group_by), "left_anti"
    )
