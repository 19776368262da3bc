"""Spark helpers shared by the corpus operators: run NumPy over texts and join the results back.

Operators shuffle hashes and positions rather than texts. Their results are keyed by ``ROW_KEY``
and joined to the documents at the end, which shuffles only the affected documents.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import wraps
from types import MethodType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from laketier.functions.columns import any_of
from laketier.llm.arrays import find_runs
from laketier.operators.key_filter import split_by_bloom_filter
from laketier.operators.skew import join_on
from laketier.sizing import fits_broadcast, input_bytes, is_small, repartition_if_needed
from laketier.sources.parquet import write_parquet
from laketier.sources.scratch import materialize, scratch_folder, scratch_scope
from laketier.sources.table import Transform

# The text hash distinguishes rows with duplicate or null ids.
ROW_KEY = ["doc_id", "text_key"]
# Texts are processed in slices of about this size, which bounds a task's temporary arrays.
SLICE_BYTES = 2**20
# Spark's minimum file split size per task, regardless of how expensive the rows are to process.
_MIN_SPLIT_BYTES = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[np.ndarray | pa.Array | list]


def clean_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and the cleaned ``text``, preserving the input row in a ``row`` struct."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_key"),
        clean_text().alias("text"),
        struct("*").alias("row"),
    )


def unpack_rows(
    df: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the input rows packed by ``pack_rows``, adding or replacing the result columns."""
    row = F.col("row")
    for name, value in (result_cols or {}).items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that Spark would read in too few tasks. Larger ones are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_if_needed(df) if input_bytes(df) < cores * _MIN_SPLIT_BYTES else df
    )


def join_sparse_results(
    df: DataFrame, results: DataFrame, how: str, keys: Sequence[str] = tuple(ROW_KEY)
) -> DataFrame:
    """Join wide rows to sparse, materialized results. Most unmatched rows skip the shuffle."""
    if is_small(df) or fits_broadcast(results):
        return join_on(df, results, keys, how, nulls_match=True)
    candidates, unmatched = split_by_bloom_filter(df, results, keys)
    joined = join_on(candidates, results, keys, how, nulls_match=True)
    keep_unmatched = how in ("left", "left_anti")
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keep_unmatched
        else joined
    )


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to checkpoint its result to shared storage and free its scratch space.

    The result survives executor loss. The step's first argument must be a DataFrame.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = f"{scratch_folder(spark, 'rows')}/data"
        with scratch_scope(), _shuffle_cleanup_enabled(spark):
            result = step(df, *args, **kwargs)
            write_parquet(result, path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Map each slice of rows to any number of output rows. Requires a ``text`` column."""
    schema = _ddl_to_arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield _to_record_batch(func(batch[row_slice]), schema)
            _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_batches, ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
) -> DataFrame:
    """Map each group to any number of output rows. The caller must bound the group size."""
    schema = _ddl_to_arrow_schema(ddl)

    def map_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _to_record_batch(func(pa.concat_batches(group.to_batches())), schema)
        )

    return df.groupBy(*keys).applyInArrow(map_group, ddl)


def make_text_udf(
    func: Callable[..., Columns], ddl: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one struct per row. Its first argument is the text."""
    schema = _ddl_to_arrow_schema(ddl)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = (
            [col[row_slice] for col in columns]
            for row_slice in iter_slices(columns[0], slice_bytes)
        )
        results = pa.concat_batches(
            [_to_record_batch(func(*chunk), schema) for chunk in chunks]
        )
        _release_memory()
        return results.to_struct_array()

    _limit_arrow_batch_size(SparkSession.active())
    udf = arrow_udf(process_batch, StructType.fromDDL(ddl))
    return lambda text, *other_cols: udf(clean_text(text), *other_cols)


def make_model_udf(
    spark: SparkSession, method: MethodType, ddl: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Broadcast a fixed-size dataclass and wrap its bound method with ``make_text_udf``."""
    model_cls = type(method.__self__)
    func = method.__func__
    fields = spark.sparkContext.broadcast(vars(method.__self__))
    return make_text_udf(
        lambda texts: func(model_cls(**fields.value), texts), ddl, slice_bytes
    )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each exceeding ``slice_bytes`` by at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    for start, length in zip(*find_runs(end_offsets // slice_bytes), strict=True):
        yield slice(start, start + length)


def sample_training_data(
    docs: DataFrame, add_label: Transform, rows_per_label: int, max_bytes: int
) -> pa.Table:
    """Return a deterministic stratified sample with ``text``, ``label`` and ``weight`` columns.

    ``add_label`` adds the ``label`` column to packed rows. The sample has at most
    ``rows_per_label`` whole texts per label and ``max_bytes`` of text in total, split evenly across
    labels. A row's weight is the number of examples it represents.
    """
    with scratch_scope():
        packed = pack_rows(docs)
        keys = [*ROW_KEY, "label"]
        examples = add_label(packed.withColumn("n", octet_length("text")))
        sizes = materialize(examples.where(isnotnull("label")).select(*keys, "n"))
        label_counts = dict(sizes.groupBy("label").count().collect())
        bytes_per_label = max_bytes // max(len(label_counts), 1)
        # Presample so that only about twice the requested rows are ranked, however large the label.
        sample_key = shiftrightunsigned(xxhash64(*ROW_KEY), 11) / 2**53
        is_presampled = any_of(
            (F.col("label") == label) & (sample_key < 2 * (rows_per_label + 10) / total)
            for label, total in label_counts.items()
        )
        window = Window.partitionBy("label").orderBy(sample_key)
        sampled_sizes = (
            sizes.where(is_presampled & (F.col("n") <= bytes_per_label))
            .distinct()
            .withColumn("place", row_number().over(window))
            .where(F.col("place") <= rows_per_label)
            .withColumn("spent", F.sum("n").over(window))
            .where(F.col("spent") <= bytes_per_label)
        )
        selected_keys = broadcast(sampled_sizes.select(*keys, "place"))
        texts = join_on(packed, selected_keys, ROW_KEY, "inner", nulls_match=True)
        sample = texts.select("text", "label", "place").distinct().toArrow()
    sample = sample.sort_by([("place", "ascending"), ("label", "ascending")])
    labels = sample["label"].to_pylist()
    weights = {
        label: label_counts[label] / labels.count(label) for label in set(labels)
    }
    return sample.append_column(
        "weight", pa.array(map(weights.get, labels), pa.float64())
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Send texts to Python in small Arrow batches, unless the user has configured a size.

    Several copies of each batch are held off-heap, and the default size is 64 MiB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory, so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it ends, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.Array):
            return values.cast(data_type)
        is_hash = isinstance(values, np.ndarray) and values.dtype == np.uint64
        return pa.array(values.view(np.int64) if is_hash else values, data_type)

    return pa.record_batch(
        list(map(to_arrow_array, columns, schema.types)), schema=schema
    )
