"""Tests for the built-in corpus queries and the pipeline, using the recorded tables."""

import re
from html import unescape
from random import Random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from laketier.llm import queries
from laketier.llm.queries import read_table
from laketier.sources.scratch import materialize
from tests.llm.corpora import apply_random_edits, junk, prose
from tests.llm.test_odd_input import CONFLICTING_COLUMN_NAMES, make_edge_case_documents
from tests.support import assert_matches_sql, write_parquet_file, collect_sorted_tuples


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.texts_without_repeats, queries.TEXTS_WITHOUT_REPEATS_SQL),
    ],
    ids=["components", "repeats"],
)
def test_query_matches_reference_sql(spark, recorded_dir, query, sql):
    assert_matches_sql(query(spark, recorded_dir), sql, recorded_dir)


@pytest.mark.parametrize(
    ("query", "table", "is_right"),
    [
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.document_languages, "documents", "lang_pred = lang"),
    ],
    ids=["quality", "language"],
)
def test_held_out_accuracy_meets_threshold(spark, recorded_dir, query, table, is_right):
    held_out_df = query(spark, recorded_dir).where("held_out")
    labeled_df = held_out_df.join(read_table(spark, recorded_dir, table), "doc_id")
    assert labeled_df.selectExpr(f"avg(int({is_right}))").first()[0] >= 0.9


def test_detects_all_verbatim_leaks_and_license_notices(spark, recorded_dir):
    texts = collect_sorted_tuples(
        read_table(spark, recorded_dir, "documents"), "doc_id", "text"
    )
    items = collect_sorted_tuples(read_table(spark, recorded_dir, "benchmark"))
    verbatim_leaks = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    expected_licensed_ids = [
        (doc_id,) for doc_id, text in texts if re.search("Licens|rights reserved", text)
    ]

    detected_leaks = collect_sorted_tuples(
        queries.benchmark_leaks(spark, recorded_dir), "doc_id", "item_id"
    )
    assert set() < verbatim_leaks <= set(detected_leaks)
    licensed_df = queries.document_licenses(spark, recorded_dir).where("licenses != ''")
    assert collect_sorted_tuples(licensed_df, "doc_id") == expected_licensed_ids


def test_page_texts_match_article_content(spark, recorded_dir):
    def extract_article_text(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_sorted_tuples(
        read_table(spark, recorded_dir, "pages"), "page_id", "html"
    )
    expected = [(page_id, extract_article_text(html)) for page_id, html in pages]
    assert (
        collect_sorted_tuples(
            queries.page_texts(spark, recorded_dir), "page_id", "text"
        )
        == expected
    )


def test_source_mix_meets_budget_within_upsampling_cap(spark, recorded_dir):
    mix_df = queries.source_mix(spark, recorded_dir)
    corpus_size, sampled_size = mix_df.selectExpr("sum(size)", "sum(taken)").first()
    assert (
        sampled_size == pytest.approx(1.5 * corpus_size, rel=0.03)
        and mix_df.where("taken > 2 * size").isEmpty()
    )


def test_flags_documents_over_token_limit(spark, recorded_dir):
    token_counts_df = queries.document_tokens(spark, recorded_dir)
    assert set(
        collect_sorted_tuples(
            token_counts_df, "over_limit", "n_tokens > 1024", "n_tokens <= n_bytes"
        )
    ) == {
        (False, False, True),
        (True, True, True),
    }


def test_each_pipeline_stage_drops_only_expected_documents(spark, tmp_path):
    random = Random(1)
    clean_texts = [prose(random, 150) for _ in range(120)]
    benchmark_item = prose(random, 30)
    passage = " ".join(clean_texts[3].split()[:60])
    injected_texts = {
        200: clean_texts[1],
        201: apply_random_edits(random, clean_texts[2], 1),
        202: f"{passage} {(unique_text := prose(random, 100))}",
        203: passage,
        204: f"{prose(random, 100)} {apply_random_edits(random, benchmark_item, 3)}",
    }
    texts = (
        dict(enumerate(clean_texts + [junk(random, 150) for _ in range(60)]))
        | injected_texts
    )
    rows = [
        (doc_id, text, f"s{doc_id % 3}", len(text)) for doc_id, text in texts.items()
    ]
    ddl = "doc_id long, text string, source string, n_chars long"
    labels = [(doc_id, int(doc_id < 120)) for doc_id in range(180)]
    write_parquet_file(tmp_path / "documents.parquet", ddl, rows)
    write_parquet_file(tmp_path / "labels.parquet", "doc_id long, quality int", labels)
    write_parquet_file(
        tmp_path / "benchmark.parquet",
        "item_id long, text string",
        [(0, benchmark_item)],
    )

    docs, dropped_ids = read_table(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, str(tmp_path)))
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            [
                n
                for (n,) in collect_sorted_tuples(
                    docs.join(output_df, "doc_id", "left_anti"), "doc_id"
                )
            ]
        )
        docs = output_df
    assert dropped_ids == [list(range(120, 180)), [200, 201], [203], [204]]
    assert collect_sorted_tuples(docs) == [
        *rows[:120],
        (202, unique_text, "s1", len(unique_text)),
    ]

    argv = [str(tmp_path), f"{tmp_path}/mix.parquet"]
    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    copy_counts_df = read_table(spark, str(tmp_path), "mix").groupBy("source").count()
    assert dict(collect_sorted_tuples(copy_counts_df)) == pytest.approx(
        {"s0": 80, "s1": 67, "s2": 34}, abs=2
    )


@pytest.mark.parametrize("rows", [0, 100], ids=["empty", "odd"])
def test_pipeline_stages_handle_edge_case_and_empty_inputs(spark, tmp_path, rows):
    write_parquet_file(
        tmp_path / "labels.parquet", "doc_id long, quality int", [(None, 1), (1, None)]
    )
    write_parquet_file(
        tmp_path / "benchmark.parquet", "item_id long, text string", [(None, None)]
    )
    docs = (
        make_edge_case_documents(spark)
        .withColumn("n_chars", lit(None).cast("long"))
        .limit(rows)
    )
    input_count = docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert docs.count() == input_count
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert {*CONFLICTING_COLUMN_NAMES, "copy_no"} <= set(
        docs.columns
    ) and docs.isEmpty() == (not rows)
