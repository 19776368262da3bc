"""Detect benchmark contamination in training texts, including edited and paraphrased copies.

Seeds are short word n-grams of the benchmark items. Seed rarity is estimated from corpus-wide word
frequencies, so an item leaked a million times still keeps its seeds. Rare seeds are the join key
between passages and items, and each candidate pair is scored with a word-level Smith-Waterman
alignment. Case and punctuation are ignored throughout.

Only fixed-size Bloom filters are broadcast unconditionally, so the benchmark can be of any size.
At most the texts that contain a rare seed are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    collect_set,
    every,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    percent_rank,
    pmod,
    struct,
)

from laketier.llm.arrays import reduce_sliding_windows, find_runs
from laketier.llm.frames import (
    ROW_KEY,
    Columns,
    clean_text,
    join_sparse_results,
    pack_rows,
    map_texts,
    ensure_parallelism,
    stored,
    unpack_rows,
)
from laketier.llm.words import TokenizedTexts, normalize_texts
from laketier.operators.skew import lookup_join
from laketier.sources.scratch import materialize

# Alignment scoring: reward for a matching word, penalties for a substitution and for a gap.
MATCH, MISMATCH, GAP = 2, 1, 1
# Bloom filter size in 64-bit words (4 MiB). More keys add false positives, never false negatives.
BLOOM_FILTER_WORDS = 2**19


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for selecting rare seeds and reporting leaks.

    A seed is rare if, assuming independent words, it is expected at most ``max_seed_rate`` times
    per corpus word, or at most once overall. Each item's ``rarest_share`` of seeds is always kept.

    An alignment is a leak if it reaches ``min_similarity`` of an exact copy's score. That threshold
    is clamped between the scores of verbatim runs of ``least_words`` (or the whole item, if
    shorter) and ``telling_words``.
    """

    seed_words: tuple[int, ...] = (2, 3)
    max_seed_rate: float = 1e-7
    rarest_share: float = 0.25
    min_similarity: float = 0.4
    least_words: int = 8
    telling_words: int = 13

    def least_score(self, item_length: int) -> float:
        threshold = min(
            max(self.min_similarity * item_length, self.least_words), self.telling_words
        )
        return MATCH * min(threshold, item_length)


@stored
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per input row and distinct item (``item_id``, ``text``) that leaked into it.

    Columns: ``ROW_KEY``, ``item_id``, the best alignment's ``score``, its ``similarity`` (1 for a
    verbatim copy), and its span in the document (``first_word``, ``n_words``). Texts and items
    shorter than a seed never match. Null ids are preserved.
    """
    texts = pack_rows(ensure_parallelism(docs.select("doc_id", "text"))).drop("row")
    items = benchmark.select("item_id", clean_text().alias("text")).distinct()
    items = materialize(items.withColumn("item", monotonically_increasing_id()))
    seeds = _find_rare_seeds(items, texts, search)

    pairs = _find_seed_hits(texts, seeds, search).join(seeds, "seed")
    pairs = pairs.groupBy(*ROW_KEY, "item")
    pairs = pairs.agg(collect_set(expr("position - item_position")).alias("diagonals"))
    pairs = lookup_join(materialize(pairs), items.drop("item_id"), ["item"], "inner")
    candidate = struct("item", "text", "diagonals")
    candidates = pairs.groupBy(*ROW_KEY).agg(
        collect_list(candidate).alias("candidates")
    )

    def align_batch(batch: pa.RecordBatch) -> Columns:
        return list(zip(*_align_candidates(batch, search), strict=True)) or [[]] * 7

    ddl = "doc_id long, text_key long, item long, score int, similarity double"
    candidate_texts = join_sparse_results(texts, materialize(candidates), "inner")
    leaks = materialize(
        map_texts(candidate_texts, align_batch, f"{ddl}, first_word int, n_words int")
    )
    leaks = lookup_join(leaks, items.drop("text"), ["item"], "inner")
    return leaks.select(
        *ROW_KEY, "item_id", "score", "similarity", "first_word", "n_words"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, leaving the columns unchanged."""
    leaks = materialize(find_leaks(docs, benchmark, search).select(*ROW_KEY).distinct())
    return unpack_rows(
        join_sparse_results(pack_rows(docs).drop("text"), leaks, "left_anti")
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end offsets in the item and the passage."""
    best = (0, 0, 0)
    gap_penalties = GAP * np.arange(len(passage) + 1)
    scores = np.zeros_like(gap_penalties)
    for item_end, word in enumerate(item, start=1):
        diagonal_scores = scores[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        scores[1:] = np.maximum(np.maximum(diagonal_scores, scores[1:] - GAP), 0)
        # A running maximum, offset by the gap penalties, resolves all gaps in the row in one pass.
        scores = np.maximum.accumulate(scores + gap_penalties) - gap_penalties
        passage_end = int(scores.argmax())
        if scores[passage_end] > best[0]:
            best = (int(scores[passage_end]), item_end, passage_end)
    return best


@stored
def _find_rare_seeds(
    items: DataFrame, texts: DataFrame, search: DecontaminationConfig
) -> DataFrame:
    """Return the rare ``seed`` hashes of each ``item``, with their ``item_position``."""
    seeds_by_width = (_extract_seeds(items, width) for width in search.seed_words)
    seeds = reduce(lambda acc, df: acc.union(df), seeds_by_width)
    seed_words = materialize(seeds.withColumn("word", explode("words")).drop("words"))
    word_counts = materialize(
        _count_words(texts, _build_bloom_filter(seed_words, "word"))
    )
    total_words = max(
        word_counts.where(isnull("word")).agg(F.sum("n")).first()[0] or 0, 1
    )

    # A seed with a word missing from the corpus can never match, so exclude it from the ranking.
    rates = lookup_join(seed_words, word_counts, ["word"]).groupBy(
        "item", "item_position", "seed"
    )
    rates = rates.agg(
        F.sum(F.log(col("n") / total_words)).alias("log_rate"),
        every(isnotnull("n")).alias("occurs"),
    )
    rank = percent_rank().over(
        Window.partitionBy("item").orderBy(F.round("log_rate", 6))
    )
    is_rare = col("log_rate") <= log(max(search.max_seed_rate, 1 / total_words))
    ranked = rates.where("occurs").withColumn("rank", rank)
    rare_seeds = ranked.where(is_rare | (col("rank") <= search.rarest_share))
    return rare_seeds.select("seed", "item", "item_position")


def _extract_seeds(items: DataFrame, width: int) -> DataFrame:
    def extract_ngrams(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(normalize_texts(batch["text"]))
        rows, starts = words.windows(width)
        word_hashes = words.hashes[starts[:, None] + np.arange(width)].view(np.int64)
        hashes = reduce_sliding_windows(words.hashes, width)[starts]
        return [
            batch["item"].take(rows),
            starts - words.offsets[rows],
            hashes,
            list(word_hashes),
        ]

    return map_texts(
        items,
        extract_ngrams,
        "item long, item_position int, seed long, words array<long>",
    )


def _count_words(texts: DataFrame, bloom_filter: Broadcast) -> DataFrame:
    """Count each ``word`` that passes the Bloom filter. The null row holds the corpus total."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        hashes = TokenizedTexts(normalize_texts(batch["text"])).hashes
        words, counts = pc.value_counts(
            hashes[_might_contain(hashes, bloom_filter)].view(np.int64)
        ).flatten()
        return [
            pa.concat_arrays([words, pa.nulls(1, words.type)]),
            np.append(counts, len(hashes)),
        ]

    counts = map_texts(texts.select("text"), count_batch, "word long, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _find_seed_hits(
    texts: DataFrame, seeds: DataFrame, search: DecontaminationConfig
) -> DataFrame:
    """Return every ``position`` where a text may contain a seed, including false positives."""
    bloom_filter = _build_bloom_filter(seeds, "seed")

    def find_hits(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(normalize_texts(batch["text"]))
        hits = []
        for width in search.seed_words:
            hashes = reduce_sliding_windows(words.hashes, width)
            starts = np.flatnonzero(_might_contain(hashes, bloom_filter))
            rows = np.searchsorted(words.offsets, starts, side="right") - 1
            in_bounds = starts + width <= words.offsets[rows + 1]
            hits.append((rows[in_bounds], starts[in_bounds], hashes[starts[in_bounds]]))
        rows, starts, hashes = map(np.concatenate, zip(*hits, strict=True))
        return [
            *batch.select(ROW_KEY).take(rows).columns,
            starts - words.offsets[rows],
            hashes,
        ]

    return map_texts(
        texts, find_hits, "doc_id long, text_key long, position int, seed long"
    )


def _build_bloom_filter(df: DataFrame, hash_col: str) -> Broadcast:
    """Build a Bloom filter on executors and broadcast it. Each hash sets two bits of one word."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in (52, 58)
    )
    word_index = pmod(hash_col, lit(BLOOM_FILTER_WORDS)).alias("cell")
    masks = df.groupBy(word_index).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    bitset = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bitset[masks["cell"].to_numpy()] = masks["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))


def _might_contain(hashes: np.ndarray, bloom_filter: Broadcast) -> np.ndarray:
    masks = bloom_filter.value[(hashes % BLOOM_FILTER_WORDS).view(np.int64)]
    return (masks >> (hashes >> 52 & 63)) & (masks >> (hashes >> 58)) & 1 == 1


def _align_candidates(
    batch: pa.RecordBatch, search: DecontaminationConfig
) -> Iterator[tuple]:
    """Yield each candidate item's best alignment near its seed hits, if it meets the threshold."""
    words = TokenizedTexts(normalize_texts(batch["text"]))
    candidates = batch["candidates"].flatten()
    items = TokenizedTexts(normalize_texts(candidates.field("text")))
    for index, row in enumerate(batch["candidates"].value_parent_indices().to_pylist()):
        text = words.hashes[words.offsets[row] : words.offsets[row + 1]]
        item = items.hashes[items.offsets[index] : items.offsets[index + 1]]
        diagonals = candidates.field("diagonals")[index].values.to_numpy()
        regions = _get_candidate_regions(diagonals, len(item))
        alignments = (
            (*smith_waterman(item, text[start:end]), start) for start, end in regions
        )
        score, item_end, passage_end, start = max(
            alignments, key=lambda alignment: alignment[0]
        )
        if score >= search.least_score(len(item)):
            end = start + passage_end
            n_words = smith_waterman(item[:item_end][::-1], text[start:end][::-1])[2]
            keys = (batch[name][row].as_py() for name in ROW_KEY)
            item_key = candidates.field("item")[index].as_py()
            yield *keys, item_key, score, score / (
                MATCH * len(item)
            ), end - n_words, n_words


def _get_candidate_regions(
    diagonals: np.ndarray, item_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the word ranges implied by the seed hits, padded by the item's length on each side."""
    starts = np.sort(diagonals).astype(np.int64)
    run_starts, run_lengths = find_runs(
        np.cumsum(np.diff(starts, prepend=starts[0]) > 3 * item_length)
    )
    for first, last in zip(
        starts[run_starts], starts[run_starts + run_lengths - 1], strict=True
    ):
        yield max(first - item_length, 0), last + 2 * item_length
