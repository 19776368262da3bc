"""Vectorized tokenization and hashing of Arrow text arrays, without a Python object per word."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from laketier.llm.arrays import (
    combine,
    lengths_to_offsets,
    reduce_sliding_windows,
    lengths_to_sequence_ids,
    concat_ranges,
    sum_by_sequence,
)

# Regular expression matching one word, for use with Spark's built-in functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``texts_to_bytes``."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def normalize_texts(texts: pa.Array, keep_digits: bool = True) -> pa.Array:
    """Lowercase, replace punctuation with spaces, and space-pad Chinese and Japanese characters."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7F]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    is_word_char = str.isalnum if keep_digits else str.isalpha
    table = bytes(
        byte if byte > 127 or is_word_char(chr(byte)) else 32 for byte in range(256)
    )
    data, offsets = texts_to_bytes(texts)
    return bytes_to_texts(data.tobytes().translate(table), offsets)


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace, backed by one flat byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word
    ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = texts_to_bytes(texts)
        self._inside = (self.data != 32) & (self.data - np.uint8(9) > 4)
        padded = np.concatenate([[False], self._inside, [False]])
        is_boundary = padded[1:] != padded[:-1]
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & padded[1:])
        self.ends = np.flatnonzero(is_boundary & padded[:-1])
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return combine(
                blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)], remaining
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        block_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + block_offsets,
            lengths[word_indices] - block_offsets,
        )
        hashes[long_words] += sum_by_sequence(
            tail_hashes, lengths_to_offsets(n_tail_blocks)
        )
        return hashes

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        words = bytes_to_texts(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return lengths_to_sequence_ids(counts), concat_ranges(self.offsets[:-1], counts)

    def passages(self, first_words: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the original text of each word range."""
        starts = self.starts[first_words]
        ends = self.ends[first_words + counts - 1]
        slices = (self.data[start:end] for start, end in zip(starts, ends, strict=True))
        return bytes_to_texts(b"".join(slices), lengths_to_offsets(ends - starts))


def hash_character_ngrams(
    vocabulary: pa.Array, widths: Iterable[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield character n-gram hashes and per-word counts for each width. Words are space-padded."""
    padded_text = f" {' '.join(vocabulary.to_pylist())} "
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    lengths = pc.utf8_length(vocabulary).to_numpy()
    starts = lengths_to_offsets(lengths + 1)[:-1]
    for width in widths:
        counts = np.maximum(lengths + 3 - width, 0)
        yield reduce_sliding_windows(code_points, width)[
            concat_ranges(starts, counts)
        ], counts
