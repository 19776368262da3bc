"""Cross-document exact substring deduplication using suffix automata.

Reference text is split into shards of bounded size, each shard is indexed as a suffix automaton,
and documents are streamed through the automata to compute matching statistics. Matching every
document against every shard would be quadratic, so anchors (minimizers) select the candidates. A
window's anchor is the minimum hash of its word n-grams, so equal windows have equal anchors. The
earliest document with an anchor provides the reference; later ones are matched against its shard.

A window can share its anchor with the earliest document while only duplicating a later one.
Unmatched windows therefore get a second pass that uses the hash of the whole window as the anchor.

The hottest shards are broadcast, up to a size budget, so copies of a frequent passage are matched
without a shuffle. The remaining shards are distributed to tasks with a salted shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pickle import dumps, loads

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from laketier.llm.arrays import reduce_sliding_windows, find_runs
from laketier.llm.frames import (
    ROW_KEY,
    Columns,
    join_sparse_results,
    pack_rows,
    map_groups,
    map_texts,
    ensure_parallelism,
    stored,
    make_text_udf,
    unpack_rows,
)
from laketier.llm.suffix_automaton import SuffixAutomaton
from laketier.llm.words import TokenizedTexts
from laketier.operators.skew import lookup_join
from laketier.sources.scratch import materialize

# A passage is a contiguous range of words; ``start`` is its word offset in the document.
_PASSAGE_KEY = [*ROW_KEY, "start"]
_PASSAGE_DDL = "doc_id long, text_key long, start int"
# ``text`` is null for duplicate spans and set for passages whose windows did not match.
_MATCH_RESULT_DDL = f"{_PASSAGE_DDL}, n_words int, text string"


@dataclass(frozen=True)
class ShardingConfig:
    """Size limits in words. They affect performance only, never the result."""

    shard_words: int = 32_000
    broadcast_words: int = 160_000
    streamed_words_per_task: int = 500_000


@stored
def repeated_spans(
    docs: DataFrame, min_words: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return ``ROW_KEY`` and ``spans`` for each row that contains duplicate text.

    ``spans`` is a sorted array of (``start``, ``n_words``) word ranges covering every window of
    ``min_words`` words that also occurs in a document with a smaller id. Spans may overlap.
    """
    texts = pack_rows(ensure_parallelism(docs.select("doc_id", "text"))).where(
        isnotnull("doc_id")
    )
    passages = texts.select(*ROW_KEY, lit(0).alias("start"), "text")
    first_pass = _match_passages(
        passages, min_words, max(1, min_words * 2 // 5), sharding
    )
    unmatched = first_pass.where(isnotnull("text")).drop("n_words")
    second_pass = _match_passages(
        ensure_parallelism(unmatched), min_words, min_words, sharding
    )
    spans = first_pass.union(second_pass).where(isnull("text")).groupBy(*ROW_KEY)
    return spans.agg(array_sort(collect_set(struct("start", "n_words"))).alias("spans"))


def remove_repeats(
    docs: DataFrame, min_words: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove ``repeated_spans`` from ``text``; add ``n_words`` (original count) and ``n_removed``.

    Words are compared without normalization, and duplicates are detected on the original input.
    Retained words keep their trailing whitespace. Only documents with a smaller id count as
    earlier, so duplicates within one text or across rows with the same id are retained. Rows with a
    null id are neither modified nor used as references. Null text stays null and has zero words.
    """
    spans = repeated_spans(docs, min_words, sharding)
    df = join_sparse_results(pack_rows(ensure_parallelism(docs)), spans, "left")
    remove_spans_udf = make_text_udf(
        _remove_spans, "kept string, n_words long, n_removed long"
    )
    df = df.withColumn("cut", remove_spans_udf("text", "spans"))
    counts = {name: col("cut")[name] for name in ("n_words", "n_removed")}
    return unpack_rows(df, {"text": coalesce("cut.kept", "row.text"), **counts})


@stored
def _match_passages(
    passages: DataFrame, min_words: int, anchor_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Run one pass: route passages to shards by anchor and match them against those shards."""
    pieces = _pieces(passages, min_words, anchor_words, sharding.shard_words)
    reference_words = pieces.where("is_reference").agg(F.sum("n_words")).first()[0] or 0
    shard_count = reference_words // sharding.shard_words + 1
    pieces = ensure_parallelism(pieces).withColumn(
        "shard", pmod("home", lit(shard_count))
    )
    shard_stats = pieces.groupBy("shard").agg(
        expr("sum(IF(is_reference, n_words, 0))").alias("supply"),
        expr("sum(IF(is_reference, 0, n_words))").alias("demand"),
    )
    shard_stats = materialize(shard_stats)
    is_broadcast = col("shard").isin(_select_broadcast_shards(shard_stats, sharding))
    broadcast_results = _match_broadcast(pieces.where(is_broadcast), min_words)
    salt_count = ceil(col("demand") / sharding.streamed_words_per_task).alias("lanes")
    shuffle_pieces = lookup_join(
        pieces.where(~is_broadcast),
        shard_stats.select("shard", salt_count),
        ["shard"],
        "inner",
    )
    return broadcast_results.union(
        _match_shuffled(shuffle_pieces.where("lanes > 0"), min_words)
    )


def _compute_anchors(
    passages: DataFrame, min_words: int, anchor_words: int, section_words: int
) -> DataFrame:
    """Return runs of consecutive windows that share an anchor, split at ``section`` boundaries."""

    def find_anchor_runs(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"])
        hashes = reduce_sliding_windows(words.hashes, anchor_words)
        row, first_word = words.windows(min_words)
        anchor = reduce_sliding_windows(
            hashes, min_words - anchor_words + 1, np.minimum
        )[first_word]
        first_word -= words.offsets[row]
        section = (batch["start"].to_numpy()[row] + first_word) // section_words
        run_starts, run_lengths = find_runs(row, anchor, section)
        keys = batch.select(_PASSAGE_KEY).take(row[run_starts]).columns
        return [
            *keys,
            anchor[run_starts],
            section[run_starts],
            first_word[run_starts],
            run_lengths,
        ]

    ddl = f"{_PASSAGE_DDL}, anchor long, section int, first int, windows int"
    return map_texts(passages, find_anchor_runs, ddl)


@stored
def _pieces(
    passages: DataFrame, min_words: int, anchor_words: int, section_words: int
) -> DataFrame:
    """Extract windows whose anchor occurs in multiple documents, merged into contiguous pieces.

    An anchor's ``home`` is a section of the earliest document containing it, and the windows in that
    section are its reference text. Sections are bounded in size, which bounds the reference text
    per ``home``.
    """
    anchors = materialize(
        _compute_anchors(passages, min_words, anchor_words, section_words)
    )
    anchors = anchors.withColumn("place", xxhash64("doc_id", "section"))
    reference_sections = anchors.groupBy("anchor").agg(
        min_by("place", "doc_id").alias("home"),
        (F.min("doc_id") < F.max("doc_id")).alias("recurs"),
    )
    reference_sections = materialize(reference_sections.where("recurs").drop("recurs"))
    hit = struct("first", "windows", "home", expr("home = place AS is_reference"))
    hits = anchors.join(reference_sections, "anchor").groupBy(*_PASSAGE_KEY)
    hits = materialize(hits.agg(array_sort(collect_set(hit)).alias("hits")))

    def extract_pieces(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"])
        row = batch["hits"].value_parent_indices().to_numpy()
        fields = batch["hits"].flatten().flatten()
        first_word, n_windows, reference_section, is_reference = (
            field.to_numpy(False) for field in fields
        )
        # The cumulative count of skipped windows is constant across contiguous hits.
        skipped = first_word + n_windows - np.cumsum(n_windows)
        run_starts, run_lengths = find_runs(
            row, skipped, reference_section, is_reference
        )
        n_words = (
            (first_word + n_windows)[run_starts + run_lengths - 1]
            - first_word[run_starts]
            + min_words
            - 1
        )
        row = row[run_starts]
        first_word = first_word[run_starts]
        return [
            *batch.select(ROW_KEY).take(row).columns,
            batch["start"].to_numpy()[row] + first_word,
            n_words,
            words.passages(words.offsets[row] + first_word, n_words),
            reference_section[run_starts],
            is_reference[run_starts],
        ]

    passages_with_hits = join_sparse_results(passages, hits, "inner", _PASSAGE_KEY)
    return map_texts(
        passages_with_hits,
        extract_pieces,
        f"{_MATCH_RESULT_DDL}, home long, is_reference boolean",
    )


def _select_broadcast_shards(
    shard_stats: DataFrame, sharding: ShardingConfig
) -> list[int]:
    """Greedily select the hottest shards whose combined reference text fits the broadcast budget."""
    max_candidates = 2 * sharding.broadcast_words // sharding.shard_words + 1
    selected = []
    remaining_budget = sharding.broadcast_words
    for shard, reference_words, _ in shard_stats.orderBy(desc("demand"), "shard").take(
        max_candidates
    ):
        if reference_words <= remaining_budget:
            selected.append(shard)
            remaining_budget -= reference_words
    return selected


def _match_broadcast(pieces: DataFrame, min_words: int) -> DataFrame:
    """Build the automata on executors, broadcast them, and match without a shuffle."""

    def build_shard(references: pa.RecordBatch) -> Columns:
        return [references["shard"][:1], [dumps(tuple(_build_automaton(references)))]]

    serialized_automata = map_groups(
        pieces.where("is_reference"),
        ["shard"],
        build_shard,
        "shard long, states binary",
    )
    broadcast_automata = pieces.sparkSession.sparkContext.broadcast(
        dict(serialized_automata.collect())
    )
    automata: dict[int, SuffixAutomaton] = {}

    def match_batch(batch: pa.RecordBatch) -> Columns:
        for shard in set(batch["shard"].to_pylist()) - automata.keys():
            automata[shard] = SuffixAutomaton(*loads(broadcast_automata.value[shard]))
        return _split_on_matches(batch, automata, min_words)

    return map_texts(pieces.where("NOT is_reference"), match_batch, _MATCH_RESULT_DDL)


def _match_shuffled(pieces: DataFrame, min_words: int) -> DataFrame:
    """Match with a salted shuffle, using ``lanes`` salt buckets per shard.

    Reference pieces are replicated to every bucket; each other piece is hashed to a single bucket.
    """

    def match_bucket(bucket: pa.RecordBatch) -> Columns:
        is_reference = bucket["is_reference"].to_numpy(False)
        automata = {
            bucket["shard"][0].as_py(): _build_automaton(bucket.filter(is_reference))
        }
        return _split_on_matches(bucket.filter(~is_reference), automata, min_words)

    hashed_salt = array(pmod(xxhash64(*_PASSAGE_KEY), col("lanes")))
    salts = when(col("is_reference"), expr("sequence(0, lanes - 1)")).otherwise(
        hashed_salt
    )
    salted = pieces.withColumn("lane", explode(salts))
    return map_groups(salted, ["shard", "lane"], match_bucket, _MATCH_RESULT_DDL)


def _build_automaton(references: pa.RecordBatch) -> SuffixAutomaton:
    texts = references["text"].cast(pa.large_binary()).to_pylist()
    return SuffixAutomaton.of(zip(references["doc_id"].to_pylist(), texts, strict=True))


def _split_on_matches(
    pieces: pa.RecordBatch, automata: Mapping[int, SuffixAutomaton], min_words: int
) -> Columns:
    """Split pieces into maximal duplicate spans and passages whose windows did not match."""

    def iter_results() -> Iterator[tuple]:
        for piece in pieces.to_pylist():
            words = piece["text"].encode().split()
            match_lengths = automata[piece["shard"]].matching_statistics(
                words, before=piece["doc_id"]
            )
            is_duplicate = np.array(match_lengths[min_words - 1 :]) >= min_words
            for first_word, n_windows in zip(*find_runs(is_duplicate), strict=True):
                n_words = n_windows + min_words - 1
                text = (
                    None
                    if is_duplicate[first_word]
                    else b" ".join(words[first_word : first_word + n_words])
                )
                yield piece["doc_id"], piece["text_key"], piece[
                    "start"
                ] + first_word, n_words, text

    return list(zip(*iter_results(), strict=True)) or [[]] * 5


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    """Return each row's cleaned text (null if it has no spans), word count and removed count."""
    words = TokenizedTexts(texts)
    cleaned_texts = [None] * len(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(spans.is_valid()):
        keep_mask = np.ones(words.counts[row], bool)
        for span in spans[row].as_py():
            keep_mask[span["start"] : span["start"] + span["n_words"]] = False
        starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
        end = words.text_offsets[row + 1]
        data = words.data[starts[0] : end][
            np.repeat(keep_mask, np.diff(starts, append=end))
        ]
        cleaned_texts[row], removed_counts[row] = (
            data.tobytes().rstrip(),
            np.count_nonzero(~keep_mask),
        )
    return [cleaned_texts, words.counts, removed_counts]
