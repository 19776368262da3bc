"""Exact token counts for texts of any length, in bounded memory.

A tokenizer needs about 100 bytes of memory per input character, so long texts are encoded in
overlapping chunks. Tokens near the edges of a chunk can differ from those of the full text.
Adjacent chunks are therefore joined at a shared *safe boundary*: a position where the encoder can
guarantee that the following tokens do not depend on the preceding text. If the overlap contains no
such boundary, it is widened until it does, or until one chunk covers the other.
"""

import json
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from laketier.llm.arrays import sum_by_sequence
from laketier.llm.frames import ensure_parallelism, make_text_udf
from laketier.llm.words import texts_to_bytes, bytes_to_texts

# Each distinct word is encoded once per slice of texts, so larger slices avoid more repeated work.
_SLICE_BYTES = 8 * 2**20
_PIECES_PER_CALL = 4096


class Chunk(NamedTuple):
    """A chunk's token ids and safe boundaries (``seams``: {character offset: next token index})."""

    ids: list[int]
    seams: dict[int, int]


class JsonEncoder:
    """Encoder for a ``tokenizers`` JSON file, whose model encodes each pre-token independently.

    Pre-tokenization scans left to right without lookbehind, so two scans that share a boundary
    agree from that point on. Only boundaries near a chunk edge are unreliable: the first, the last
    two, and those within a special token's length of either end.
    """

    def __init__(self, model: bytes):
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encode = partial(self._tokenizer.encode, add_special_tokens=False)
        self._specials = list(self._tokenizer.get_added_tokens_decoder().values())
        self._margin = max((len(token.content) for token in self._specials), default=0)

    def encode(self, text: str, start: int, end: int) -> Chunk:
        chunk_text = text[start:end]
        encoding = self._encode(chunk_text)
        offsets = encoding.offsets
        word_starts = (np.flatnonzero(np.diff(encoding.word_ids)) + 1).tolist()
        boundaries = [
            i
            for i in word_starts
            if self._margin < offsets[i][0] < len(chunk_text) - self._margin
        ]
        return Chunk(encoding.ids, {start + offsets[i][0]: i for i in boundaries[1:-2]})

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Count tokens in single-chunk texts, encoding each distinct word once where possible."""
        if not self._splits_before_spaces:
            return np.fromiter(map(len, map(self._encode, texts.to_pylist())), np.int64)
        data, offsets = texts_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = bytes_to_texts(data, boundaries).dictionary_encode()
        counts = np.zeros(len(pieces.dictionary), np.int64)
        for start in range(0, len(counts), _PIECES_PER_CALL):
            batch = pieces.dictionary[start : start + _PIECES_PER_CALL].to_pylist()
            encoding = self._encode(batch, is_pretokenized=True)
            counts[start : start + len(batch)] = np.bincount(
                encoding.word_ids, minlength=len(batch)
            )
        return sum_by_sequence(
            counts[pieces.indices.to_numpy()], np.searchsorted(boundaries, offsets)
        )

    @cached_property
    def _splits_before_spaces(self) -> bool:
        """Whether a space after a visible character is always a safe boundary (byte-level BPE)."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        settings = (
            {} if pre_tokenizer is None else json.loads(pre_tokenizer.__getstate__())
        )
        required_settings = {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }
        context_sensitive = (
            t.lstrip or t.rstrip or t.single_word or " " in t.content
            for t in self._specials
        )
        is_plain_byte_level = (
            required_settings.items() <= settings.items()
            and self._tokenizer.normalizer is None
        )
        return is_plain_byte_level and not any(context_sensitive)


class SentencePieceEncoder:
    """Encoder for a SentencePiece model.

    A boundary is safe if the characters on either side are never adjacent in a vocabulary piece,
    since no token can span it.
    """

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._pieces = [
            self._model.id_to_piece(piece_id) for piece_id in range(len(self._model))
        ]
        self._joinable = {pair for piece in self._pieces for pair in pairwise(piece)}

    def encode(self, text: str, start: int, end: int) -> Chunk:
        encoding = self._model.encode(text[start:end], out_type="offset_mapping")
        ids = encoding["ids"]
        offsets = encoding["offsets"]

        def is_safe_boundary(i: int) -> bool:
            pair = ids[i - 1], ids[i]
            if any(
                self._model.is_byte(piece_id) or self._model.is_unknown(piece_id)
                for piece_id in pair
            ):
                return False
            has_width = offsets[i - 1][0] < offsets[i][0] < offsets[i][1]
            boundary_chars = self._pieces[pair[0]][-1], self._pieces[pair[1]][0]
            return has_width and boundary_chars not in self._joinable

        boundaries = filter(is_safe_boundary, range(2, len(ids) - 2))
        return Chunk(ids, {start + offsets[i][0]: i for i in boundaries})

    def counts(self, texts: pa.Array) -> np.ndarray:
        return np.fromiter(
            (len(self._model.encode(text)) for text in texts.to_pylist()), np.int64
        )


Encoder = JsonEncoder | SentencePieceEncoder
ENCODERS = {".json": JsonEncoder, ".model": SentencePieceEncoder}


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 2**16,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, the tokenizer's count for the full text, or zero for null or empty text.

    No special tokens are added, and nothing is truncated or padded. ``tokenizer_file``, either a
    ``tokenizers`` ``.json`` or a SentencePiece ``.model``, is read on the driver and broadcast.
    """
    encoder_cls = ENCODERS[Path(tokenizer_file).suffix]
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )
    encoder_cache: list[Encoder] = []

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        if not encoder_cache:
            encoder_cache.append(encoder_cls(broadcast_model.value))
        needs_chunking = pc.utf8_length(texts).to_numpy() > chunk_chars
        counts = np.zeros(len(texts), np.int64)
        counts[~needs_chunking] = encoder_cache[0].counts(texts.filter(~needs_chunking))
        for row in np.flatnonzero(needs_chunking):
            segments = encode_in_chunks(
                encoder_cache[0], texts[row].as_py(), chunk_chars, overlap_chars
            )
            counts[row] = sum(map(len, segments))
        return [counts]

    count_udf = make_text_udf(count_batch, "n_tokens long", _SLICE_BYTES)
    return ensure_parallelism(docs).withColumn(
        "n_tokens", count_udf("text")["n_tokens"]
    )


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield the token ids of the full text in segments split at safe boundaries."""
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    start, end, token_offset = 0, chunk_chars, 0
    left = encoder.encode(text, start, end)
    while end < len(text):
        overlap = overlap_chars
        while True:
            right_start = max(end - overlap, start)
            right_end = end + max(chunk_chars, end - right_start)
            right = encoder.encode(text, right_start, right_end)
            if right_start == start:
                break
            shared_boundaries = [
                pos
                for pos in left.seams.keys() & right.seams.keys()
                if left.seams[pos] >= token_offset
            ]
            if shared_boundaries:
                boundary = max(shared_boundaries)
                yield left.ids[token_offset : left.seams[boundary]]
                token_offset = right.seams[boundary]
                break
            overlap *= 4
        left, start, end = right, right_start, right_end
    yield left.ids[token_offset:]
