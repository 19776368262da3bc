"""Edge-case contract tests shared by all ``laketier.llm`` operators."""

import os
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from laketier.llm.decontamination import drop_contaminated
from laketier.llm.fingerprints import OrderMinHash
from laketier.llm.jaccard import drop_near_duplicates
from laketier.llm.language import fit_language_model, identify_languages
from laketier.llm.licenses import scan_licenses
from laketier.llm.mixing import word_count
from laketier.llm.quality import fit_quality_model, score_quality
from laketier.llm.queries import TOKENIZER_FILE, plan_source_mix
from laketier.llm.site_templates import extract_main_text
from laketier.llm.substrings import remove_repeats
from laketier.llm.token_counts import count_tokens
from tests.llm.corpora import prose
from tests.support import frame, collect_sorted_tuples

# Column names that the operators use internally, or that Spark could parse as syntax.
CONFLICTING_COLUMN_NAMES = "row text_key start node spans cell tilt host template label _salt _word a.b".split()


def quality(docs):
    labels = frame(
        docs.sparkSession, "doc_id long, label int", [(1, 0), (3, 0), (3, 1)]
    )
    return score_quality(docs, fit_quality_model(docs, labels))


def decontamination(docs):
    benchmark_df = frame(
        docs.sparkSession, "item_id long, text string", [(1, "not in any text")]
    )
    return drop_contaminated(docs, benchmark_df)


def token_counts(docs):
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


# Maps each name to its operator and an output column that must be non-null in every row.
OPERATORS = {
    "quality": (quality, "score"),
    "near duplicates": (drop_near_duplicates, None),
    "licenses": (scan_licenses, "licenses"),
    "decontamination": (decontamination, None),
    "mixing": (
        lambda docs: plan_source_mix(docs.withColumn("size", word_count())),
        "copies",
    ),
    "pages": (
        lambda docs: extract_main_text(docs.withColumn("html", col("text"))),
        "text",
    ),
    "language": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        "lang_pred",
    ),
    "fingerprints": (
        lambda docs: docs.withColumn("print", OrderMinHash().fingerprint()),
        "print",
    ),
    "token counts": (token_counts, "n_tokens"),
    "substrings": (remove_repeats, "n_removed"),
}


def make_edge_case_documents(spark):
    texts = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "one id"),
        (3, "two texts"),
    ]
    texts += [
        (4, prose(Random(1), 200_000)),
        (5, "x" * 300_000),
        (6, "\x00 \U0001f600"),
    ]
    rows = [(*row, *[[None, "aa", "bb"][i % 3]] * 3) for i, row in enumerate(texts)]
    docs = frame(
        spark, "doc_id int, text string, lang string, source string, url string", rows
    )
    invalid_utf8_df = spark.sql(
        "SELECT 7 AS doc_id, CAST(X'61FF20C3' AS string) AS text"
    )
    docs = docs.unionByName(invalid_utf8_df, allowMissingColumns=True)
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_preserves_other_columns(spark, as_if_large, name):
    operator, output_column = OPERATORS[name]
    docs = make_edge_case_documents(spark)
    if output_column and output_column not in docs.columns:
        docs = docs.withColumn(output_column, lit(None).cast("date"))
    result = operator(docs).toArrow()

    assert len(set(result.column_names)) == result.num_columns
    assert sorted(result["doc_id"].to_pylist(), key=str) == [
        1,
        2,
        2,
        3,
        3,
        4,
        5,
        6,
        7,
        None,
    ]
    assert all(
        set(result[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMN_NAMES
    )
    assert not output_column or result[output_column].null_count == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, output_column = OPERATORS[name]
    result = operator(make_edge_case_documents(spark).limit(0))
    assert (
        collect_sorted_tuples(result) == []
        and (output_column or "text") in result.columns
    )
