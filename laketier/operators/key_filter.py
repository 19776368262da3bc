"""A Bloom filter over the keys of a batch, used to avoid shuffling most of a large table.

The filter is a DataFrame of 64-bit words, and each key sets three bits in one of them. The false
positive rate is about 10% at 25 million keys. More keys raise it but never cause false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr

from laketier.functions.columns import quoted

# Upper bound on the filter's row count, which makes it safe to broadcast.
MAX_WORDS = 2**21
# Offsets into a key's hash from which its bit positions are read.
_BIT_OFFSETS = (40, 46, 52)


def split_by_bloom_filter(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``batch`` and rows whose key definitely is not.

    The keys must have the same types on both sides.
    """
    word_index, mask = _word_index_and_mask(keys)
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left").drop(
        "_word"
    )
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.where(may_match).drop("_bits"), joined.where(~may_match).drop("_bits")


def prefilter_by_time_bound(
    df: DataFrame, time_col: str, bounds: DataFrame, bound_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows at or after their key's time bound, without shuffling ``df``.

    Keys that hash to the same word share the earliest of their bounds. As with
    ``split_by_bloom_filter``, the keys must have the same types on both sides.
    """
    word_index, _ = _word_index_and_mask(keys)
    min_bounds = bounds.groupBy(word_index.alias("_word")).agg(
        F.min(bound_col).alias("_floor")
    )
    join_condition = (word_index == col("_word")) & (col(time_col) >= col("_floor"))
    return df.join(broadcast(min_bounds), join_condition, "left_semi")


def _word_index_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    hash_expr = f"xxhash64({', '.join(map(quoted, keys))})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in _BIT_OFFSETS
    )
    return expr(f"pmod({hash_expr}, {MAX_WORDS})"), expr(" | ".join(bit_exprs))
