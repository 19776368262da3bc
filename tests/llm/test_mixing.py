from math import ceil, log
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from laketier.llm import mixing
from tests.support import (
    frame,
    get_max_partition_rows,
    get_query_plan,
    collect_sorted_tuples,
)

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"


def build_copy_plan(docs, weights, budget):
    histogram = mixing.build_size_histogram(docs)
    weights = frame(docs.sparkSession, "source string, weight double", weights.items())
    return mixing.plan_copies(
        docs, histogram, mixing.compute_source_targets(histogram, weights, budget)
    )


def test_excess_budget_from_capped_sources_is_redistributed_by_weight(spark):
    docs = frame(
        spark,
        DOC_SIZES_SCHEMA,
        [(1, "B", 10), (2, "a", 50), (3, "é", 140), (4, None, 200)],
    )
    histogram = mixing.build_size_histogram(docs)
    weights = mixing.assign_cyclic_weights(histogram, (5, 2, 1))
    targets = mixing.compute_source_targets(histogram, weights, budget=1.5)

    assert collect_sorted_tuples(weights) == [(None, 5), ("B", 5), ("a", 2), ("é", 1)]
    assert collect_sorted_tuples(targets) == [
        (None, 200, 400),
        ("B", 10, 20),
        ("a", 50, 100),
        ("é", 140, 80),
    ]


def test_weighting_many_sources_avoids_single_partition(spark, as_if_large):
    sources = [f"{i:03}" for i in range(899)] + [None]
    histogram = mixing.build_size_histogram(
        frame(spark, DOC_SIZES_SCHEMA, [(1, source, 12) for source in sources])
    )
    weights = mixing.assign_cyclic_weights(histogram, (5, 2, 1))
    targets = mixing.compute_source_targets(histogram, weights, budget=1.5)

    assert get_max_partition_rows(weights.where("weight > 0")) < len(sources) / 2
    expected = dict(zip(sources, [24, 20, 10] * 300, strict=True))
    assert dict(collect_sorted_tuples(targets, "source", "target")) == expected


def test_sampling_rates_use_exponential_tilting_and_copies_meet_targets(
    spark, either_size
):
    random = Random(1)
    sources = ["hot", "hot", "up", "down", None]
    rows = [
        (n, random.choice(sources), ceil(random.lognormvariate(5, 1.2)))
        for n in range(1500)
    ]
    docs = frame(spark, DOC_SIZES_SCHEMA, rows)
    weights = {"hot": 8, "up": 5, "down": 0.5, None: 3}
    plan = build_copy_plan(docs, weights, budget=1.0)

    sums = (F.sum(col("size") * col(name)) for name in ("rate", "copies"))
    for _, target, expected_size, sampled_size in collect_sorted_tuples(
        plan.groupBy("source", "target").agg(*sums)
    ):
        assert expected_size == pytest.approx(target, rel=mixing.TOLERANCE)
        assert sampled_size == pytest.approx(target, abs=50)
    for source in weights:
        unclipped_df = plan.where(
            col("source").eqNullSafe(source) & col("rate").between(1e-9, 1.999)
        )
        tilts = [
            log(rate) / size
            for rate, size in collect_sorted_tuples(unclipped_df, "rate", "size")
        ]
        assert min(tilts) == pytest.approx(max(tilts))
    assert plan.where("copies NOT IN (floor(rate), ceil(rate)) OR copies > 2").isEmpty()
    repartitioned_plan = build_copy_plan(docs.repartition(5), weights, budget=1.0)
    assert collect_sorted_tuples(
        repartitioned_plan, "doc_id", "copies"
    ) == collect_sorted_tuples(plan, "doc_id", "copies")
    assert "Python" not in get_query_plan(plan)


def test_copy_plan_handles_edge_case_sizes_sources_and_ids(spark):
    rows = [
        (1, "full", 5),
        (1, "full", 5),
        (None, "full", 7),
        (2, "full", None),
        (3, "full", -4),
    ]
    rows += [(4, "unweighted", 9), (5, "wordless", 0)]
    plan = build_copy_plan(
        frame(spark, DOC_SIZES_SCHEMA, rows),
        {"full": 1, "wordless": 1, "absent": 9},
        budget=3,
    )

    assert collect_sorted_tuples(plan, "doc_id", "target", "copies") == [
        (None, 34, 2),
        (1, 34, 2),
        (1, 34, 2),
        (2, 34, 0),
        (3, 34, 0),
        (4, 0, 0),
        (5, 0, 0),
    ]
    copies = collect_sorted_tuples(mixing.explode_copies(plan), "doc_id", "copy_no")
    assert copies == [(None, 1), (None, 2), (1, 1), (1, 1), (1, 2), (1, 2)]


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = frame(spark, "text string", [(None,), ("",), (" a\x0bb\xa0c\n",)])
    assert collect_sorted_tuples(texts.select(mixing.word_count())) == [
        (0,),
        (0,),
        (2,),
    ]
