from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from laketier.llm.chain import forward_backward
from laketier.llm.frames import sample_training_data
from laketier.llm.language import fit_language_model, identify_languages
from laketier.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpora import SYLLABLES, make_documents_df, junk, prose
from tests.support import frame, records, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, label int"
LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def language_model(spark):
    rng = Random(1)
    languages = list(SYLLABLES) * 30
    rows = [
        (n, prose(rng, 100, language), language) for n, language in enumerate(languages)
    ]
    edge_cases = [
        (None, "ka to", "aa"),
        (100, None, "xx"),
        (101, "12 34", "yy"),
        (102, "kato", None),
    ]
    return fit_language_model(frame(spark, LABELLED_DOCS_SCHEMA, rows + edge_cases))


def test_quality_model_generalizes_to_held_out_documents(spark):
    rng = Random(1)
    texts = [(prose if n % 4 else junk)(rng, rng.randint(20, 200)) for n in range(400)]
    docs_df = make_documents_df(spark, enumerate(texts))
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    model = fit_quality_model(
        docs_df, frame(spark, LABELS_SCHEMA, [*labels, (None, 0), (1, None), (999, 0)])
    )

    filtered_df = drop_low_quality(docs_df.where("doc_id >= 200"), model)
    assert collect_sorted_tuples(filtered_df) == [
        (doc_id, texts[doc_id]) for doc_id in range(200, 400) if doc_id % 4
    ]
    noisy_tail_text = texts[1] + "".join(
        f" {word}$$$" for word in prose(rng, 20_000).split()
    )
    assert drop_low_quality(
        make_documents_df(spark, [(1, noisy_tail_text)]), model
    ).isEmpty()
    refit_model = fit_quality_model(
        docs_df.repartition(3), frame(spark, LABELS_SCHEMA, labels)
    )
    assert np.array_equal(refit_model.embeddings, model.embeddings)


def test_quality_score_is_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs_df, frame(spark, LABELS_SCHEMA, []))
    assert collect_sorted_tuples(score_quality(docs_df, model), "score") == [
        (0.5,),
        (0.5,),
    ]


def test_training_sample_respects_row_and_byte_limits(spark):
    rows = [(doc_id, "x" * (10 if doc_id < 50 else 300)) for doc_id in range(100)]
    sample = sample_training_data(
        make_documents_df(spark, rows),
        lambda df: df.withColumn("label", col("doc_id") < 50),
        rows_per_label=5,
        max_bytes=1_400,
    )
    actual = sorted(
        zip(*sample.select(["label", "weight"]).to_pydict().values(), strict=True)
    )
    assert actual == [(False, 25)] * 2 + [(True, 10)] * 5


@pytest.mark.parametrize("many_labels", [3, 4], ids=["by sequence", "in lanes"])
def test_forward_backward_matches_brute_force(monkeypatch, many_labels):
    monkeypatch.setattr("laketier.llm.chain.MANY_LABELS", many_labels)
    rng = np.random.default_rng(1)
    lengths = [1, 7, 2, 6, 1, 5]
    emissions = rng.normal(size=(sum(lengths), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    starts = np.cumsum([0, *lengths[:-1]])
    for start, length in zip(starts, lengths, strict=True):
        idx = np.arange(start, start + length)
        paths = np.array([*product(range(3), repeat=length)])
        weights = np.exp(
            emissions[idx, paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[idx, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)

    actual = forward_backward(
        emissions, transitions, np.isin(np.arange(len(emissions)), starts)
    )
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_identifies_language_of_unseen_texts(spark, language_model):
    rng = Random(2)
    rows = [(0, prose(rng, 8, language), language) for language in list(SYLLABLES) * 30]
    predictions_df = identify_languages(
        frame(spark, LABELLED_DOCS_SCHEMA, rows), language_model
    )
    assert language_model.languages == list(SYLLABLES)
    assert predictions_df.where(
        "lang_pred != lang OR score NOT BETWEEN 0.8 AND 1"
    ).isEmpty()


def test_detects_code_switching_and_resolves_ambiguous_words_by_context(
    spark, language_model
):
    text = "kato rukana an toruka nakato schlung verich an bergung ichverge gever"
    (row,) = records(
        identify_languages(make_documents_df(spark, [(1, text)]), language_model)
    )
    assert [tuple(span.values()) for span in row["lang_spans"]] == [
        (0, 5, "aa"),
        (5, 6, "bb"),
    ]
    assert (row["lang_pred"], row["score"]) == ("bb", pytest.approx(6 / 11, abs=0.02))


def test_language_is_undetermined_without_letters_or_training_data(
    spark, language_model
):
    docs_df = make_documents_df(spark, [(1, None), (2, ""), (3, "12 ½ -- ́")])
    untrained_model = fit_language_model(frame(spark, LABELLED_DOCS_SCHEMA, []))
    for predictions_df in (
        identify_languages(docs_df, language_model),
        identify_languages(make_documents_df(spark, [(1, "kato")]), untrained_model),
    ):
        assert set(
            collect_sorted_tuples(
                predictions_df, "lang_pred", "score", "size(lang_spans)"
            )
        ) == {("und", 0, 0)}
