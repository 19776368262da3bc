"""Hot key detection and skew-resistant joins."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from laketier.functions.columns import quoted, order_keys_strings_last
from laketier.operators.key_filter import split_by_bloom_filter
from laketier.sizing import (
    HOT_KEY_ROWS,
    should_prune,
    fits_broadcast,
    is_small,
    get_setting,
    shuffle_partition_count,
)

# Expected number of sampled rows for a key at the hot key threshold.
SAMPLES_PER_TASK = 16
# Maximum number of hot keys to salt, or the shuffle partition count if that is larger. Any
# remaining key therefore has fewer rows than an average partition, and is handled normally.
SPREAD_KEYS = 1_000


def sample_keys(df: DataFrame, keys: Sequence[str], *columns: Column) -> DataFrame:
    """Take a small sample of ``df`` for planning, with the hash of its keys as column ``key``."""
    fraction = min(1.0, SAMPLES_PER_TASK / get_setting(df.sparkSession, HOT_KEY_ROWS))
    return df.sample(fraction, seed=0).select(xxhash64(*keys).alias("key"), *columns)


def frequent_keys(sample_df: DataFrame) -> dict[int, int]:
    """Map the hash of each hot key in a ``sample_keys`` sample to its sampled row count."""
    counts_df = sample_df.groupBy("key").count().where(f"count >= {SAMPLES_PER_TASK}")
    max_keys = max(SPREAD_KEYS, shuffle_partition_count(sample_df.sparkSession))
    return dict(counts_df.orderBy(desc("count")).take(max_keys))


def hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the ``frequent_keys`` of ``df``: the keys with too many rows for one task."""
    return {} if is_small(df) else frequent_keys(sample_keys(df, keys))


def salt_count(
    key_hash: Column, hot_key_counts: Mapping[int, int], most: int
) -> Column:
    """Return a key's salt bucket count: at least twice the tasks it would fill, capped at ``most``.

    Counts are powers of four, so each row needs only a few set lookups, however many keys are hot.
    """
    keys_by_salt_count: dict[int, list[int]] = defaultdict(list)
    for key, sample_count in hot_key_counts.items():
        keys_by_salt_count[
            min(most, 4 ** ceil(log(2 * sample_count / SAMPLES_PER_TASK, 4)))
        ].append(key)
    count_exprs = (
        when(key_hash.isin(keys), count) for count, keys in keys_by_salt_count.items()
    )
    return coalesce(*count_exprs, lit(1))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most one row per key.

    A lookup table under the session's broadcast threshold is left for Spark to broadcast. Otherwise
    the hot keys of ``df`` are salted, and only their lookup rows are replicated. AQE skew join
    handling is no substitute: it does not apply when one side of the join is an aggregate.
    """
    if (
        is_small(df)
        or fits_broadcast(lookup_df)
        or not (hot_key_counts := hot_keys(df, keys))
    ):
        return join_on(df, lookup_df, keys, how, nulls_match)
    # Equal numbers of different widths hash differently, so cast both sides to the same types.
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    num_salts = salt_count(
        key_hash, hot_key_counts, shuffle_partition_count(df.sparkSession)
    )
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_on(salted_df, replicated_df, [*keys, "_salt"], how, nulls_match).drop(
        "_salt"
    )


def sparse_lookup_join(
    df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Run a ``lookup_join`` where few rows are expected to match, such as a table against a batch.

    If the batch is too large to broadcast, a Bloom filter avoids shuffling most unmatched rows.
    """
    use_bloom_filter = should_prune(df, batch_df) and not fits_broadcast(batch_df)
    if not use_bloom_filter or df.select(*keys).dtypes != batch_df.select(*keys).dtypes:
        return lookup_join(df, batch_df, keys, how, nulls_match)
    candidates_df, unmatched_df = split_by_bloom_filter(df, batch_df, keys)
    joined_df = lookup_join(candidates_df, batch_df, keys, how, nulls_match)
    keeps_unmatched = how in ("left", "left_anti")
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if keeps_unmatched
        else joined_df
    )


def semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key is in ``other_df``. Either side may have duplicate keys."""
    return sparse_lookup_join(
        df, other_df.select(*keys).distinct(), keys, "left_semi", nulls_match
    )


def anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``. Either side may have duplicate keys."""
    return lookup_join(
        df, other_df.select(*keys).distinct(), keys, "left_anti", nulls_match
    )


def prune_by_keys(df: DataFrame, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``df`` to the keys in ``batch_df`` if worth the cost, else return it unchanged."""
    return semi_join(df, batch_df, keys) if should_prune(df, batch_df) else df


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, preserving the left side's key columns and column order."""
    key_aliases = {
        key: f"_right_{index}"
        for index, key in enumerate(order_keys_strings_last(left, keys))
    }
    operator = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{quoted(key)} {operator} {alias}" for key, alias in key_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined_df.drop(*key_aliases.values())
