import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from laketier.llm.arrays import reduce_sliding_windows
from laketier.llm.frames import iter_slices
from laketier.llm.words import TokenizedTexts, normalize_texts
from tests.llm.corpora import extract_words


@given(
    st.lists(st.text("ab é\t\n\x0b\x00\xa0", max_size=40), max_size=6),
    st.integers(0, 2),
)
def test_batch_tokenization_and_hashing_match_per_text_results(texts, offset):
    tokenized = TokenizedTexts(pa.array(texts, pa.string())[offset:])
    expected = [extract_words(text) for text in texts[offset:]]
    all_words = [word for words in expected for word in words]
    vocabulary, word_indices = tokenized.vocabulary()

    assert tokenized.counts.tolist() == list(map(len, expected))
    assert vocabulary.take(word_indices).to_pylist() == all_words
    word_hash_pairs = set(zip(all_words, tokenized.hashes, strict=True))
    assert len(word_hash_pairs) == len(set(all_words)) == len(set(tokenized.hashes))


@given(st.lists(st.integers(0, 99), max_size=30), st.integers(1, 12))
def test_sliding_window_reduction_matches_brute_force(values, window_size):
    expected = [
        min(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    assert (
        reduce_sliding_windows(np.array(values, int), window_size, np.minimum).tolist()
        == expected
    )


def test_normalization_lowercases_strips_punctuation_and_splits_cjk():
    (text,) = normalize_texts(pa.array(["Éa, “b-2” 中文!"])).to_pylist()
    assert text.split() == ["éa", "b", "2", "中", "文"]


def test_slices_cover_all_texts_without_splitting_long_text():
    texts = pa.array(["ab", "", "c" * 50, "d", "ef"])
    assert [
        texts[batch_slice].to_pylist() for batch_slice in iter_slices(texts, 10)
    ] == [
        ["ab", ""],
        ["c" * 50, "d", "ef"],
    ]
