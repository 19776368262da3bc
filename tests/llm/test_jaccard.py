from fractions import Fraction
from random import Random

import pytest

from laketier.llm import jaccard
from laketier.llm.jaccard import drop_near_duplicates, jaccard_components
from laketier.llm.shingles import SimilarityConfig
from laketier.operators.identity import component_roots
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    prose,
    extract_words,
)
from tests.support import sort_rows, collect_sorted_tuples


def cluster_brute_force(rows, similarity):
    """Return each row's ID, shingle count, component ID (smallest reachable ID) and link count."""
    width = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    tokenized = (
        [word.encode().lower() for word in extract_words(text)] for _, text in rows
    )
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    adjacency = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if a and len(a & b) >= threshold * len(a | b)
        }
        for a in shingle_sets
    ]
    results = []
    for idx, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {idx}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        ids = (rows[node][0] for node in visited if rows[node][0] is not None)
        results.append(
            (
                doc_id,
                len(shingle_sets[idx]),
                min(ids, default=None),
                len(adjacency[idx] - {idx}),
            )
        )
    return sort_rows(results)


def make_near_duplicate_corpus():
    """Build near-duplicates around the threshold, an edit chain, boilerplate and edge cases."""
    rng = Random(1)
    texts = [
        None,
        "",
        " \n",
        "a",
        "A",
        "a b",
        "É",
        "é",
        "a b c d e",
        "a b c d e a b c d e",
    ]
    for n_words in (3, 8, 14, 25, 60, 61, 200):
        original = prose(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(n_words // 25 + 2))
            for _ in range(14)
        ]
    chain = [prose(rng, 120)]
    for _ in range(20):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    boilerplate = prose(rng, 70)
    texts += chain + [
        f"{boilerplate} {prose(rng, n_words)}" for n_words in range(1, 30)
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, chain[0]),
        (None, "lone"),
        (3, chain[5]),
        (3, chain[5]),
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 0.85), SimilarityConfig(1, 0.5)], ids=str
)
def test_components_match_brute_force(spark, either_size, similarity):
    rows = make_near_duplicate_corpus()
    result_df = jaccard_components(
        make_documents_df(spark, rows), similarity, block_shingles=500
    )
    expected = [row[:3] for row in cluster_brute_force(rows, similarity)]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_counts_each_link_once(spark):
    rows = make_near_duplicate_corpus()
    result_df = jaccard_components(
        make_documents_df(spark, rows), count_links=True, block_shingles=500
    )
    columns = "doc_id", "n_shingles", "component_id", "n_links"
    assert collect_sorted_tuples(result_df, *columns) == cluster_brute_force(
        rows, SimilarityConfig()
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    result_df = jaccard_components(
        make_documents_df(spark, enumerate(texts)), SimilarityConfig(1, 0.85)
    )
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


@pytest.fixture
def tile_sizes(monkeypatch):
    """Return a list that records the number of shingle sets in each verified tile."""
    sizes, original_verify = [], jaccard._verify_tiles

    def spy_verify_tiles(tiles, similarity):
        sizes.extend(
            size for *_, size in tiles.groupBy("low", "high").count().collect()
        )
        return original_verify(tiles, similarity)

    monkeypatch.setattr(jaccard, "_verify_tiles", spy_verify_tiles)
    return sizes


def test_verifies_large_near_duplicate_cluster_once_in_small_blocks(spark, tile_sizes):
    rng = Random(2)
    original = prose(rng, 200)
    copies = [f"{original} copy{i}" for i in range(600)]
    others = [f"{original[:200]} {prose(rng, 150)}" for _ in range(300)]
    result_df = jaccard_components(
        make_documents_df(spark, enumerate(copies + others)), block_shingles=6_000
    )

    assert result_df.where("component_id = 0").count() == 600
    assert max(tile_sizes) < 60 and sum(tile_sizes) < 650


def test_skips_comparisons_between_large_clusters_linked_by_edit_chain(
    spark, tile_sizes
):
    rng = Random(4)
    chain = [prose(rng, 200)]
    for _ in range(16):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    copies = [f"{original} copy{i}" for original in chain[::8] for i in range(200)]
    rows = list(enumerate(copies + chain))
    result_df = jaccard_components(make_documents_df(spark, rows), block_shingles=6_000)

    expected = [row[:3] for row in cluster_brute_force(rows, SimilarityConfig())]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "n_shingles", "component_id")
        == expected
    )
    assert {component for *_, component in expected} == {0}
    assert sum(tile_sizes) < 5 * len(rows)


def test_deduplication_keeps_one_row_per_cluster(spark, either_size):
    text = prose(Random(3), 80)
    rows = [(5, text), (5, text), (7, f"{text} more"), (None, text), (8, None), (9, "")]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, [*rows, (None, "x"), (None, "x")])
    )
    assert collect_sorted_tuples(deduped_df) == [
        (None, "x"),
        (5, text),
        (8, None),
        (9, ""),
    ]


def test_clusters_near_duplicates_with_few_links_per_document(spark, monkeypatch):
    # Synthetic data: copies of one text, each with two words replaced.
    texts = [
        " ".join(
            f"own{n}" if i in (n % 200, n * 37 % 199) else f"w{i}" for i in range(200)
        )
        for n in range(400)
    ]
    link_counts = []

    def spy_component_roots(links):
        link_counts.append(links.count())
        return component_roots(links)

    monkeypatch.setattr("laketier.llm.jaccard.component_roots", spy_component_roots)
    docs_df = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    assert [row.component_id for row in jaccard_components(docs_df).collect()] == [
        0
    ] * len(texts)
    assert max(link_counts) < 3 * len(texts)
