"""Corpus operators with production settings, each exposed as ``query(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    to_json,
    trim,
)

from laketier.llm import mixing
from laketier.llm.decontamination import find_leaks
from laketier.llm.frames import ensure_parallelism
from laketier.llm.jaccard import jaccard_components
from laketier.llm.language import fit_language_model, identify_languages
from laketier.llm.licenses import scan_licenses
from laketier.llm.quality import QualityModel, fit_quality_model, score_quality
from laketier.llm.shingles import SimilarityConfig
from laketier.llm.site_templates import extract_main_text
from laketier.llm.substrings import remove_repeats
from laketier.llm.token_counts import count_tokens
from laketier.sources.scratch import materialize

# Below 0.5 because dropping a good document costs more than keeping a low-quality one.
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold_id(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a model on the quality labels, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").where(fold_id(5) != 0)
    return fit_quality_model(docs, labels.selectExpr("doc_id", "quality AS label"))


def plan_source_mix(doc_sizes: DataFrame) -> DataFrame:
    """Compute the number of copies of each document needed to match the source weights."""
    histogram = mixing.build_size_histogram(doc_sizes)
    weights = mixing.assign_cyclic_weights(histogram, SOURCE_WEIGHTS)
    targets = mixing.compute_source_targets(histogram, weights, MIX_BUDGET, MAX_COPIES)
    return mixing.plan_copies(doc_sizes, histogram, targets, MAX_COPIES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Use the ``held_out`` rows to evaluate generalization."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(spark, docs, data_dir), QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", (fold_id(5) == 0).alias("held_out"), "score", "predicted"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with Jaccard >= 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    components = jaccard_components(
        docs, SimilarityConfig(shingle_words=4, threshold=0.85)
    )
    return components.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 2, 2)), lambda i: array_to_string(w[i:i + 3], ' '))) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.one)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licenses (comma-separated) and scan findings (JSON)."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("license_findings").alias("n_findings"),
        to_json("license_findings").alias("findings"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated (document, benchmark item) pairs with match location and similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).drop("text_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    return plan_source_mix(doc_sizes).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article text with the site template removed."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and switch count, training on two of three folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = fold_id(3) == 1
    predictions = identify_languages(docs, fit_language_model(docs.where(~is_held_out)))
    switches = greatest(size("lang_spans") - 1, lit(0)).alias("n_switches")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", switches
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return byte and token counts per document, flagging those that exceed the context window.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a text hash."""
    deduped = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    text = coalesce("text", lit(""))
    normalized = trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


TEXTS_WITHOUT_REPEATS_SQL = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 48)) AS start, unnest(list_transform(
        range(1, len(w) - 48), lambda i: array_to_string(w[i:i + 49], ' '))) AS passage
    FROM words),
repeats AS (FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS place FROM words)
    ANTI JOIN removed USING (doc_id, place) GROUP BY ALL)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""
