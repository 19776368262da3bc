from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from laketier.llm.arrays import combine
from laketier.llm.fingerprints import OrderMinHash
from tests.llm.corpora import apply_random_edits, prose
from tests.support import frame, collect_sorted_tuples


def estimate_similarities(spark, sketch, pairs):
    df = frame(
        spark, "n int, a string, b string", ((n, *pair) for n, pair in enumerate(pairs))
    )
    df = df.withColumns({name: sketch.fingerprint(name) for name in "ab"})
    return [
        value
        for _, value in collect_sorted_tuples(
            df.select("n", sketch.likeness(df.a, df.b))
        )
    ]


@given(st.text("ab😀", max_size=40), st.text("ab😀", max_size=40))
def test_kmer_hashes_match_iff_text_and_occurrence_match(text_a, text_b):
    def enumerate_kmers(text):
        kmers = [text[i : i + 3] for i in range(len(text))]
        return [(kmer, kmers[:i].count(kmer)) for i, kmer in enumerate(kmers)]

    sketch = OrderMinHash(kmer_chars=3)
    expected = enumerate_kmers(text_a) + enumerate_kmers(text_b)
    hashes = [*sketch.numbered_kmers(text_a), *sketch.numbered_kmers(text_b)]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_each_permutation_hashes_its_smallest_kmers_in_text_order():
    sketch = OrderMinHash(picks=3)
    text = prose(Random(1), 2_000)
    kmers, expected = sketch.numbered_kmers(text), ""
    for factor in sketch.factors():
        digest = np.zeros(1, np.uint64)
        for position in sorted(np.argsort(kmers * factor)[:3]):
            digest = combine(digest, kmers[[position]])
        expected += f"{digest[0] % 2**32:08x}"
    assert sketch.sign(text) == expected


def test_similarity_decreases_with_edit_count(spark):
    rng = Random(2)
    text = prose(rng, 1_000)
    others = [
        *(apply_random_edits(rng, text, edits) for edits in (0, 20, 300)),
        prose(rng, 1_000, "bb"),
    ]
    identical, near, far, unrelated = estimate_similarities(
        spark, OrderMinHash(), ((text, other) for other in others)
    )
    assert 1 == identical > near > 0.8 > far > unrelated == 0


def test_detects_reordering_that_plain_minhash_misses(spark):
    rng = Random(3)
    blocks = [prose(rng, 300) for _ in range(8)]
    pairs = [(" ".join(blocks), " ".join(reversed(blocks)))]
    assert estimate_similarities(spark, OrderMinHash(picks=1), pairs)[0] > 0.9
    assert estimate_similarities(spark, OrderMinHash(), pairs)[0] < 0.6


def test_handles_null_empty_and_short_texts(spark):
    pairs = [(None, ""), ("", "a"), ("a", "a"), ("ab", "ba")]
    assert estimate_similarities(spark, OrderMinHash(), pairs) == [1, 0, 1, 0]
