"""Top-N and latest-row selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tidewharf.session import cut_lineage

EXTRACTED_AT = "_extracted_at"

# Number of 64-bit words in the duplicate-key bitmap, which also caps its broadcast row count.
BITMAP_WORDS = 1 << 19


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit before the shuffle as well (``WindowGroupLimit``), so a group of any
    size sends at most ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def get_latest_rows(
    df: DataFrame, *keys: str, by: Sequence[str] = (EXTRACTED_AT,)
) -> DataFrame:
    """Return the latest row per key, ordering on the ``by`` columns descending with nulls last."""
    return top_n_per_group(df, keys, [desc(name) for name in by], 1, "_rank").drop(
        "_rank"
    )


def get_latest_rows_low_shuffle(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate like :func:`get_latest_rows`, for wide stored tables with mostly unique keys.

    Only key hashes are shuffled to find duplicates, which are recorded in a fixed-size bitmap.
    Rows that match the bitmap are ranked and the rest skip the shuffle. A false positive ranks
    first for its key, so a saturated bitmap costs time but never changes the result.
    ``df`` is read three times and must return the same rows each time.
    """
    key_hash = col("_key_hash")
    word = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    mask = expr("shiftleft(1L, int(_key_hash & 63))")
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    duplicates = hashed.groupBy(key_hash).count().filter(col("count") > 1)
    bitmap = cut_lineage(
        duplicates.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )

    probed = hashed.join(broadcast(bitmap), word == col("_word"), "left")
    is_unique = coalesce("_bits", lit(0)).bitwiseAND(mask) == 0
    candidates = probed.filter(~is_unique).select(df.columns)
    return (
        probed.filter(is_unique)
        .select(df.columns)
        .unionByName(get_latest_rows(candidates, *keys))
    )
