from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from laketier.llm.decontamination import drop_contaminated, find_leaks, smith_waterman
from tests.llm.corpora import make_documents_df, apply_random_edits, prose
from tests.support import frame, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_score_matches_full_dp_matrix(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, column in np.ndindex(len(item), len(passage)):
        match_score = scores[row, column] + (2 if item[row] == passage[column] else -1)
        gap_score = max(scores[row, column + 1], scores[row + 1, column]) - 1
        scores[row + 1, column + 1] = max(match_score, gap_score, 0)
    assert smith_waterman(np.array(item), np.array(passage))[0] == scores.max()


def test_finds_verbatim_and_edited_leaks_without_false_positives(spark, either_size):
    rng = Random(1)
    items = [prose(rng, 40) for _ in range(20)]
    leaks = [
        apply_random_edits(rng, item, edits=i // 2) for i, item in enumerate(items)
    ]
    leaks[1] = items[1].upper().replace(" ", ",\n")
    texts = [f"{prose(rng, 30)} {leak} {prose(rng, 300)}" for leak in leaks]
    texts += [prose(rng, 300) for _ in range(100)]
    texts += [" ".join(items[0].split()[:5]), " ".join(sorted(items[0].split()))]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        frame(spark, ITEMS_SCHEMA, enumerate(items)),
    )

    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == [
        (i, i) for i in range(20)
    ]
    verbatim = collect_sorted_tuples(
        leaks_df.where("doc_id < 2"), "score", "similarity", "first_word", "n_words"
    )
    assert verbatim == [(80, 1.0, 30, 40)] * 2


def test_finds_every_leak_of_high_frequency_item(spark):
    rng = Random(2)
    item = prose(rng, 30)
    leak = apply_random_edits(rng, item, 6)
    texts = [f"{prose(rng, 20)} {'' if doc_id % 3 else leak}" for doc_id in range(900)]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        frame(spark, ITEMS_SCHEMA, [(7, item)]),
    )
    assert collect_sorted_tuples(leaks_df, "doc_id") == [
        (doc_id,) for doc_id in range(0, 900, 3)
    ]


def test_handles_null_empty_short_and_duplicate_inputs(spark):
    item = prose(Random(3), 20)
    items_df = frame(
        spark,
        ITEMS_SCHEMA,
        [(None, item), (None, item), (1, None), (2, ""), (3, "clean")],
    )
    docs_df = make_documents_df(
        spark, [(None, item), (1, item), (1, item), (1, "clean"), (2, None)]
    )

    leaks = collect_sorted_tuples(find_leaks(docs_df, items_df), "doc_id", "item_id")
    assert leaks == [(None, None), (1, None), (1, None)]
    assert collect_sorted_tuples(drop_contaminated(docs_df, items_df)) == [
        (1, "clean"),
        (2, None),
    ]
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 5
