from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from laketier.llm.substrings import ShardingConfig, remove_repeats
from laketier.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    prose,
    extract_words,
)
from tests.support import sort_rows, collect_sorted_tuples


def deduplicate_brute_force(rows, window_size):
    min_doc_ids = {}
    for doc_id, text in (row for row in rows if row[0] is not None):
        words = extract_words(text)
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    results = []
    for doc_id, text in rows:
        words, removed_positions = extract_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_ids[tuple(words[start : start + window_size])] < doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, remaining_words, len(words), len(removed_positions)))
    return sort_rows(results)


def run_substring_deduplication(spark, rows, *args):
    deduplicated = collect_sorted_tuples(
        remove_repeats(make_documents_df(spark, rows), *args)
    )
    return sort_rows(
        (doc_id, extract_words(text), *counts) for doc_id, text, *counts in deduplicated
    )


@given(
    st.lists(st.text("ab", max_size=12), max_size=5),
    st.text("abc", max_size=14),
    st.integers(0, 5),
)
def test_matching_statistics_count_only_earlier_documents(
    references, query, query_doc_id
):
    automaton = SuffixAutomaton.of(
        enumerate(" ".join(text).encode() for text in references)
    )
    earlier_text = "|".join(references[:query_doc_id])
    expected = [
        max(
            length
            for length in range(end + 1)
            if query[end - length : end] in earlier_text
        )
        for end in range(1, len(query) + 1)
    ]
    assert (
        automaton.matching_statistics(" ".join(query).encode().split(), query_doc_id)
        == expected
    )


@pytest.mark.parametrize(
    "sharding",
    [ShardingConfig(), ShardingConfig(40, 0, 100), ShardingConfig(100, 600, 300)],
    ids=str,
)
def test_substring_deduplication_matches_brute_force(spark, as_if_large, sharding):
    random = Random(1)
    # With a two-word vocabulary, short n-grams repeat often and most anchors point to the wrong document.
    texts = [" ".join(random.choices("ab", k=random.randrange(90))) for _ in range(40)]
    original = prose(random, 300)
    texts += [
        apply_random_edits(random, original, n_edits) for n_edits in (9, 0, 3, 30)
    ]
    texts += ["echo " * 200, "echo " * 12, "echo " * 11, None, "", original.upper()]
    random.shuffle(texts)
    rows = [
        *enumerate(texts, start=-5),
        (None, original),
        *[(70, original)] * 2,
        (2, "b " * 30),
    ]
    assert run_substring_deduplication(
        spark, rows, 12, sharding
    ) == deduplicate_brute_force(rows, 12)


def test_default_minimum_match_length_is_fifty_words(spark):
    words = [f"w{i}" for i in range(50)]
    passage = " ".join(words)
    rows = [
        (1, f"{passage} {passage}"),
        (2, f"before\n{passage.replace(' ', '\t ')} after  all"),
        (3, " ".join(words[1:])),
        (4, passage),
        (5, None),
    ]
    assert collect_sorted_tuples(remove_repeats(make_documents_df(spark, rows))) == [
        (*rows[0], 100, 0),
        (2, "before\nafter  all", 53, 50),
        (*rows[2], 49, 0),
        (4, "", 50, 50),
        (5, None, 0, 0),
    ]
