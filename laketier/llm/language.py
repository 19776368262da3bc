"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes and suffixes, its character n-grams, and the language lexicons
that contain it. Learned transitions favour the same label for adjacent words unless the evidence is
strong, and forward-backward gives each word's marginal probabilities. Labels are per document, so
training splices runs of words from different documents into code-switched sequences.

The model is fitted on a bounded sample and has a fixed size. Inference needs no shuffle. Its cost
per word is quadratic in the number of languages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from laketier.llm.arrays import (
    combine,
    mix64,
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
    find_runs,
    sum_by_sequence,
)
from laketier.llm.chain import forward_backward
from laketier.llm.frames import (
    Columns,
    make_model_udf,
    ensure_parallelism,
    sample_training_data,
)
from laketier.llm.words import TokenizedTexts, hash_character_ngrams, normalize_texts

UNDETERMINED = "und"
NGRAM_WIDTHS = (1, 2, 3)
# Affix lengths include the word boundary marker.
AFFIX_WIDTHS = (4, 5)
_LETTER_PATTERN = r"\p{L}"
# Each word needs several values per language, so this is divided by the language count per slice.
_SLICE_BUDGET = 2**23

# Per feature type: the flattened hash buckets of all words, and the number of buckets per word.
Features = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first two fields limit the size of the in-memory sample."""

    rows_per_language: int = 500
    max_sample_bytes: int = 8 * 2**20
    buckets: int = 2**16
    lexicon_words: int = 2_000
    mean_run_words: int = 24
    runs_per_step: int = 128
    steps: int = 100
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """CRF weights per (bucket, language) and (language, next language), plus hashed lexicons."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: TokenizedTexts) -> tuple[Features, np.ndarray]:
        """Return the features of the distinct words, and each word's vocabulary index."""
        vocabulary, vocab_ids = words.vocabulary()
        feature_hashes = list(hash_character_ngrams(vocabulary, NGRAM_WIDTHS))
        for hashes, counts in hash_character_ngrams(vocabulary, AFFIX_WIDTHS):
            offsets = lengths_to_offsets(counts)
            has_affix = counts > 0
            affix_indices = np.column_stack([offsets[:-1], offsets[1:] - 1])[has_affix]
            feature_hashes.append((hashes[affix_indices.ravel()], 2 * has_affix))

        word_hashes = np.zeros(len(vocabulary), np.uint64)
        word_hashes[vocab_ids] = words.hashes
        membership_hashes = np.zeros_like(word_hashes)
        for lexicon in self.lexicons:
            membership_hashes = combine(
                membership_hashes,
                pc.is_in(word_hashes, pa.array(lexicon)).to_numpy(False),
            )
        feature_hashes.append((membership_hashes, np.ones(len(word_hashes), int)))
        n_buckets = len(self.weights)
        return [
            ((mix64(values) % n_buckets).view(np.int64), counts)
            for values, counts in feature_hashes
        ], vocab_ids

    def emissions(self, features: Features) -> np.ndarray:
        return sum(
            sum_by_sequence(self.weights.take(buckets, 0), lengths_to_offsets(counts))
            for buckets, counts in features
        )

    def label(self, texts: pa.Array) -> Columns:
        """Predict each text's main language, that language's expected word share, and the spans."""
        if not self.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [[]] * len(texts),
            ]
        words = _tokenize(
            pc.if_else(pc.match_substring_regex(texts, _LETTER_PATTERN), texts, "")
        )
        features, vocab_ids = self.features(words)
        positions = concat_ranges(0, words.counts)
        emissions = self.emissions(features).take(vocab_ids, 0)
        marginals, _ = forward_backward(emissions, self.transitions, positions == 0)

        shares = (
            sum_by_sequence(marginals, words.offsets)
            / np.maximum(words.counts, 1)[:, None]
        )
        label_names = pa.array([*self.languages, UNDETERMINED])
        main_language = label_names.take(
            np.where(words.counts > 0, shares.argmax(axis=1), len(self.languages))
        )
        word_labels = marginals.argmax(axis=1)
        span_starts, lengths = find_runs(
            lengths_to_sequence_ids(words.counts), word_labels
        )
        spans = pa.StructArray.from_arrays(
            [
                positions[span_starts],
                lengths,
                label_names.take(word_labels[span_starts]),
            ],
            names=["first_word", "n_words", "lang"],
        )
        spans_by_text = pa.ListArray.from_arrays(
            np.searchsorted(span_starts, words.offsets), spans
        )
        return [main_language, shares.max(axis=1).round(9), spans_by_text]


def fit_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of labelled documents with at least one letter.

    If there are no such documents, the model labels every text as undetermined.
    """
    label = when(col("text").rlike(_LETTER_PATTERN), col("row.lang"))
    sample_limits = training.rows_per_language, training.max_sample_bytes
    sample = sample_training_data(
        docs, lambda df: df.withColumn("label", label), *sample_limits
    )
    languages, text_labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    words = _tokenize(sample["text"].combine_chunks())
    labels = np.repeat(text_labels, words.counts)

    def build_lexicon(label: int) -> np.ndarray:
        hashes, counts = np.unique(words.hashes[labels == label], return_counts=True)
        # Exclude words seen only once, which would leak the label of their own training example.
        most_frequent = np.argsort(-counts, kind="stable")[: training.lexicon_words]
        return hashes[most_frequent[counts[most_frequent] > 1]]

    model = LanguageModel(
        languages=languages.tolist(),
        lexicons=[build_lexicon(label) for label in range(len(languages))],
        weights=np.zeros((training.buckets, len(languages)), np.float32),
        transitions=np.zeros((len(languages), len(languages))),
    )
    if len(languages) > 1:
        _train_adagrad(model, words, labels, training)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its expected share of the words as ``score``, and ``lang_spans``.

    A span (``first_word``, ``n_words``, ``lang``) covers consecutive words with the same predicted
    language, where words are runs of letters. Ties go to the language that sorts first. A text
    that is null or has no letters is labelled ``und``, with a score of 0 and no spans.
    """
    spans_ddl = "array<struct<first_word: long, n_words: long, lang: string>>"
    ddl = f"lang_pred string, score double, lang_spans {spans_ddl}"
    slice_bytes = _SLICE_BUDGET // max(len(model.languages), 4)
    prediction = make_model_udf(docs.sparkSession, model.label, ddl, slice_bytes)(
        "text"
    )
    result_cols = {
        name: prediction[name] for name in ("lang_pred", "score", "lang_spans")
    }
    return ensure_parallelism(docs).withColumns(result_cols)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(normalize_texts(texts, keep_digits=False))


def _train_adagrad(
    model: LanguageModel,
    words: TokenizedTexts,
    labels: np.ndarray,
    training: TrainingConfig,
) -> None:
    """Maximize the likelihood of spliced sequences with AdaGrad, updating the model in place."""
    rng = np.random.default_rng(training.seed)
    features, vocab_ids = model.features(words)
    feature_offsets = [lengths_to_offsets(counts) for _, counts in features]
    one_hot = np.eye(len(model.languages))
    params = [model.weights, model.transitions]
    accumulators = list(map(np.ones_like, params))
    # A word has dozens of features but one transition, so transitions use a higher learning rate.
    learning_rates = [training.learning_rate, 5 * training.learning_rate]
    for _ in range(training.steps):
        word_indices, is_sequence_start = _sample_spliced_sequences(
            words, rng, training
        )
        batch_ids = vocab_ids[word_indices]
        batch_features = [
            (
                buckets[concat_ranges(offsets[batch_ids], counts[batch_ids])],
                counts[batch_ids],
            )
            for (buckets, counts), offsets in zip(
                features, feature_offsets, strict=True
            )
        ]
        marginals, expected_transitions = forward_backward(
            model.emissions(batch_features), model.transitions, is_sequence_start
        )

        targets = one_hot[labels[word_indices]]
        batch_buckets = np.concatenate([buckets for buckets, _ in batch_features])
        feature_to_word = np.concatenate(
            [lengths_to_sequence_ids(counts) for _, counts in batch_features]
        )
        errors = (targets - marginals).T
        gradients = [
            np.column_stack(
                [
                    np.bincount(batch_buckets, e[feature_to_word], len(model.weights))
                    for e in errors
                ]
            ),
            targets[:-1].T * ~is_sequence_start[1:] @ targets[1:]
            - expected_transitions,
        ]
        for param, gradient, accumulator, rate in zip(
            params, gradients, accumulators, learning_rates, strict=True
        ):
            accumulator += gradient**2
            param += rate * gradient / np.sqrt(accumulator)


def _sample_spliced_sequences(
    words: TokenizedTexts, rng: np.random.Generator, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Sample runs of words, four per sequence. Return word indices and a sequence-start mask."""
    text_indices = rng.choice(np.flatnonzero(words.counts), training.runs_per_step)
    target_lengths = rng.geometric(1 / training.mean_run_words, len(text_indices))
    lengths = np.minimum(target_lengths, words.counts[text_indices])
    run_starts = rng.integers(words.counts[text_indices] - lengths + 1)
    is_sequence_start = np.zeros(lengths.sum(), bool)
    is_sequence_start[lengths_to_offsets(lengths)[:-1:4]] = True
    return (
        concat_ranges(words.offsets[text_indices] + run_starts, lengths),
        is_sequence_start,
    )
