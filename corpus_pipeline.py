"""Build a training mix from raw documents: filter, deduplicate, decontaminate, and weight sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``labels`` and ``benchmark``
tables, and processes the full output of the previous stage. Empty input gives empty output, and
columns other than ``doc_id``, ``text``, ``source`` and ``n_chars`` pass through unchanged.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from laketier.llm.decontamination import drop_contaminated
from laketier.llm.frames import unpack_rows
from laketier.llm.jaccard import drop_near_duplicates
from laketier.llm.mixing import explode_copies, word_count
from laketier.llm.quality import drop_low_quality
from laketier.llm.queries import (
    QUALITY_THRESHOLD,
    plan_source_mix,
    train_quality_model,
    read_table,
)
from laketier.llm.shingles import SimilarityConfig
from laketier.llm.substrings import remove_repeats
from laketier.session import build_session
from laketier.sources.files import Location
from laketier.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    return drop_low_quality(
        docs, train_quality_model(spark, docs, sf_dir), QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate cluster to a single row with the lowest ``doc_id``.

    Rows without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a lower ``doc_id``.

    ``n_chars`` is recomputed for modified documents, and those that lose all their words are
    dropped. Documents that had no words or have no id are left unchanged.
    """
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", struct("*").alias("row")), min_words=50
    )
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = expr("IF(n_removed > 0, length(text), row.n_chars)")
    return unpack_rows(
        deduped_df.where("n_removed = 0 OR n_removed < n_words"), updates
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item, verbatim or edited. Rows without text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy, numbered by ``copy_no``. Rows without words are dropped."""
    sized_df = docs.select(
        "doc_id", "source", word_count().alias("size"), struct("*").alias("row")
    )
    return unpack_rows(
        explode_copies(plan_source_mix(sized_df)), {"copy_no": col("copy_no")}
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``, materializing each stage to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Write the training mix of a folder's documents as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "target", help="the folder for the mix, which must not exist yet"
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    if Location(spark, options.target).exists():
        parser.error(f"{options.target} exists already")
    run(spark, options.source).write.parquet(options.target)


if __name__ == "__main__":
    main()
