"""Plain Parquet folders: writing, reading with schema merging, and listing files."""

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

# The schema of Spark's binaryFile source.
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# For large rows that are written more than once: much smaller files than Spark's default codec.
HIGH_COMPRESSION_CODEC = "zstd"
_WRITE_OPTIONS = {
    # Codes and names fit a small dictionary. IDs, hashes and timestamps never do, and with the
    # 1 MiB default the writer spends a third of its time on dictionaries that it then discards.
    "parquet.dictionary.page.size": 32 * 2**10,
    # Readers only receive complete folders, so no _SUCCESS marker is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
# Fragments of Parquet and Hadoop error messages that indicate a corrupt file.
_CORRUPTION_MESSAGES = (
    "not a Parquet file",
    # Footer length is checked before the trailing magic bytes and is arbitrary in a truncated file.
    "footer is too large",
    "corrupted file",
    "can not read class",
    "Checksum error",
)


class UnreadableFileError(Exception):
    """Raised when a file is truncated or is not valid Parquet, as opposed to inaccessible."""


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    rows_per_file: int | None = None,
    codec: str | None = None,
) -> None:
    """Write ``rows`` to a new folder. A codec set on the session overrides ``codec``."""
    file_size_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    codec = codec and rows.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", codec
    )
    writer = rows.write.options(**_WRITE_OPTIONS, **file_size_options)
    writer.parquet(path, partitionBy=partition_by, compression=codec)


def make_schema_reader(spark: SparkSession) -> Callable[[str], str]:
    """Return a function that reads a file's schema as text, using the session's Hadoop config.

    It reads only the footer and raises ``UnreadableFileError`` if that is missing or corrupt.
    """
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    read_footer = getattr(
        spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter

    def read_file_schema(path: str) -> str:
        try:
            return (
                read_footer(hadoop_conf, hadoop_path(path))
                .getFileMetaData()
                .getSchema()
                .toString()
            )
        except Py4JJavaError as error:
            message = error.java_exception.toString()
            if any(fragment in message for fragment in _CORRUPTION_MESSAGES):
                raise UnreadableFileError(message) from None
            raise

    return read_file_schema


def to_utc_schema(schema: StructType) -> StructType:
    """Convert top-level timezone-naive timestamp fields (the pandas default) to UTC timestamps."""
    return StructType(list(map(_to_utc_field, schema)))


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read all Parquet files under ``path`` into one DataFrame, merging their schemas.

    Columns and nested fields are matched by name and are null where a file lacks them.
    Timezone-naive timestamps are read as UTC (see ``to_utc_schema``).
    """
    reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    df = reader.parquet(path)
    utc_schema = to_utc_schema(df.schema)
    return df if utc_schema == df.schema else reader.schema(utc_schema).parquet(path)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List ``file_path`` and ``size_bytes`` for data files in ``paths`` without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(list(paths)).selectExpr(
        "path AS file_path", "length AS size_bytes"
    )


def _to_utc_field(field: StructField) -> StructField:
    is_naive = field.dataType == TimestampNTZType()
    return StructField(field.name, TimestampType()) if is_naive else field
