"""Classify document quality using supervised subword embeddings.

Based on fastText (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016): a text
is represented by the mean embedding of its hashed words, word bigrams and character n-grams, and a
softmax layer maps that mean to label probabilities. The model has a fixed size and is trained on a
bounded sample. Scoring reads each text once and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct

from laketier.llm.arrays import (
    combine,
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
    sum_by_sequence,
)
from laketier.llm.frames import (
    Columns,
    make_model_udf,
    ensure_parallelism,
    iter_slices,
    sample_training_data,
)
from laketier.llm.words import TokenizedTexts, hash_character_ngrams

NGRAM_WIDTHS = (2, 3, 4)
# Every text ends with this feature, so its weight in the mean encodes the text length.
_END_OF_TEXT = 0
# Replaces a word that repeats the previous one, so what the model learns about repetition
# generalizes to unseen words. The tab prevents a collision with any real word.
_REPEAT_MARKER = "\tditto"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first two fields limit the size of the in-memory sample."""

    rows_per_label: int = 1_000
    max_sample_bytes: int = 32 * 2**20
    buckets: int = 2**18
    dimensions: int = 8
    epochs: int = 5
    least_steps: int = 4_000
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Hash bucket embeddings and an output layer mapping their mean to logits for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, texts: pa.Array) -> Columns:
        """Return the probability of label 1. The layer is linear, so it can run before pooling."""
        log_odds = (self.embeddings @ (self.output[:, 1] - self.output[:, 0])).astype(
            np.float64
        )
        return [
            0.5 + 0.5 * np.tanh(_Features(texts, len(log_odds)).means(log_odds) / 2)
        ]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, ``label`` 0 or 1) using only text features.

    Other labels and null ids are ignored, and a document with both labels is an example of both
    classes. With no training examples, the model scores every text 0.5.
    """
    labels = labels.where(isnotnull("doc_id") & col("label").isin(0, 1))
    labels = labels.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "CAST(label AS int) AS label"
    )
    limits = config.rows_per_label, config.max_sample_bytes
    sample = sample_training_data(
        docs, lambda df: df.join(labels.distinct(), "doc_id"), *limits
    )
    return _train_sgd(sample, config)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Null or empty text is scored using only the end-of-text feature.
    """
    score_udf = make_model_udf(docs.sparkSession, model.score, "score double")
    docs = ensure_parallelism(docs).withColumn("score", score_udf("text")["score"])
    return docs.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return documents scoring at least ``threshold``, preserving the input columns."""
    scored = score_quality(
        docs.select("text", struct("*").alias("row")), model, threshold
    )
    return scored.where("predicted = 1").select("row.*")


class _Features:
    """Hashed features for a batch of texts. Subword features are computed once per distinct word."""

    def __init__(self, texts: pa.Array, num_buckets: int):
        def to_bucket_ids(hashes: np.ndarray) -> np.ndarray:
            return (hashes % (num_buckets - 1) + 1).astype(np.int32)

        self.words = words = TokenizedTexts(texts)
        vocabulary, self.entries = words.vocabulary()
        vocab_hashes = np.zeros(len(vocabulary) + 1, np.uint64)
        vocab_hashes[self.entries] = words.hashes
        is_repeat = (self.entries == np.roll(self.entries, 1)) & (
            concat_ranges(0, words.counts) > 0
        )
        self.entries = np.where(is_repeat, len(vocabulary), self.entries)
        vocabulary = pa.concat_arrays(
            [vocabulary, pa.array([_REPEAT_MARKER], vocabulary.type)]
        )
        feature_groups = [
            (vocab_hashes, np.ones(len(vocab_hashes), int)),
            *hash_character_ngrams(vocabulary, NGRAM_WIDTHS),
        ]
        self.subwords = [
            (to_bucket_ids(hashes), counts) for hashes, counts in feature_groups
        ]

        hashes = vocab_hashes[self.entries]
        self.pairs = to_bucket_ids(combine(hashes, np.roll(hashes, -1)))
        self.pairs[words.offsets[1:][words.counts > 0] - 1] = _END_OF_TEXT

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over each text's features."""
        word_sums = sum(
            sum_by_sequence(values[ids], lengths_to_offsets(counts))
            for ids, counts in self.subwords
        )
        features_per_word = sum(counts for _, counts in self.subwords) + 1
        text_sums = sum_by_sequence(
            word_sums[self.entries] + values[self.pairs], self.words.offsets
        )
        num_features = sum_by_sequence(
            features_per_word[self.entries], self.words.offsets
        )
        return np.where(
            num_features > 0,
            text_sums / np.maximum(num_features, 1),
            values[_END_OF_TEXT],
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct bucket ids and their relative frequencies."""
        vocab_ids = np.concatenate(
            [lengths_to_sequence_ids(counts) for _, counts in self.subwords]
        )
        word_buckets = np.concatenate([ids for ids, _ in self.subwords])[
            np.argsort(vocab_ids)
        ]
        sizes = sum(counts for _, counts in self.subwords)
        offsets = lengths_to_offsets(sizes)
        for start, end in zip(
            self.words.offsets[:-1], self.words.offsets[1:], strict=True
        ):
            word_ids = self.entries[start:end]
            bigrams = self.pairs[start:end] if end > start else np.int32([_END_OF_TEXT])
            bucket_ids = np.concatenate(
                [
                    word_buckets[concat_ranges(offsets[word_ids], sizes[word_ids])],
                    bigrams,
                ]
            )
            unique_ids, counts = np.unique(bucket_ids, return_counts=True)
            yield unique_ids, (counts / len(bucket_ids)).astype(np.float32)


def _train_sgd(sample: pa.Table, config: TrainingConfig) -> QualityModel:
    """Minimize cross-entropy with SGD, using one text per step and linear learning rate decay."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output = rng.normal(size=(config.dimensions, 2)).astype(np.float32)
    if not sample.num_rows:
        return QualityModel(embeddings, output)

    texts = sample["text"].combine_chunks()
    batches = (
        _Features(texts[batch_slice], config.buckets)
        for batch_slice in iter_slices(texts)
    )
    bags = [bag for batch in batches for bag in batch.bags()]
    one_hot_labels = np.eye(2, dtype=np.float32)[sample["label"].to_numpy()]
    weights = sample["weight"].to_numpy()
    num_steps = max(config.epochs * len(bags), config.least_steps)
    for step, index in enumerate(
        rng.choice(len(bags), num_steps, p=weights / weights.sum())
    ):
        bucket_ids, freqs = bags[index]
        vectors = embeddings.take(bucket_ids, axis=0)
        mean = freqs @ vectors
        logits = mean @ output
        exp_logits = np.exp(logits - logits.max())
        error = (
            (one_hot_labels[index] - exp_logits / exp_logits.sum())
            * config.learning_rate
            * (1 - step / num_steps)
        )
        # Normalize the update so its effect on the mean is independent of the feature count.
        embeddings[bucket_ids] = vectors + np.outer(
            freqs / (freqs @ freqs), output @ error
        )
        output += np.outer(mean, error) / (1 + mean @ mean)
    return QualityModel(embeddings, output)
