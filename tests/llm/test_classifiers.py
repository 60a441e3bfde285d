"""Test the compression-based toxicity and quality classifiers on held-out texts. Insults and junk are synthetic."""

import pickle
import random

import pytest

from hearsay.llm.calibration import Sample
from hearsay.llm.quality_classifier import QualityModel
from hearsay.llm.toxicity import ToxicityModel, drop_toxic
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    replace_words,
    sort_rows,
    make_doc_rows,
    random_text,
)
from tests.rows import create_df

LABELS_SCHEMA = "doc_id long, label long"
INSULTS = ["grobnik", "Zarfwit", "PLONKHEAD!", "dribbler,", "wuzzock"]


def insulting(seed, words=120):
    rng = random.Random(seed)
    tokens = random_text(seed, words).split()
    for index in rng.sample(range(words), 4):
        tokens[index] = rng.choice(INSULTS)
    return " ".join(tokens)


def junk(seed):
    text = random_text(seed, 120)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        (random_text(seed, 4) + " ") * 30,
    ][seed % 3]


def ordinary(seed):
    return random_text(seed, 20 + seed * 37 % 400)


def train_classifier(spark, model_cls, make_negative, make_positive):
    rows = make_doc_rows(
        [(make_positive if n % 4 == 0 else make_negative)(n) for n in range(400)], 0
    )
    return model_cls.train(
        create_docs_df(spark, rows),
        create_df(spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)]),
    )


def scores(spark, model, texts, num_partitions=3):
    scored_df = create_docs_df(spark, make_doc_rows(texts), num_partitions).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def toxicity(spark):
    return train_classifier(spark, ToxicityModel, ordinary, insulting)


@pytest.fixture(scope="module")
def quality(spark):
    return train_classifier(spark, QualityModel, junk, ordinary)


@pytest.mark.parametrize(
    "name, zero, one", [("toxicity", ordinary, insulting), ("quality", junk, ordinary)]
)
def test_classifies_held_out_texts(spark, request, name, zero, one):
    model = pickle.loads(pickle.dumps(request.getfixturevalue(name)))
    held_out_seeds = range(1_000, 1_100)
    assert (
        max(scores(spark, model, map(zero, held_out_seeds)))
        < 0.5
        <= min(scores(spark, model, map(one, held_out_seeds)))
    )


def test_detects_toxicity_at_end_of_long_text(spark, toxicity):
    clean_score, toxic_score = scores(
        spark,
        toxicity,
        [random_text(7, 50_000), random_text(7, 50_000) + " " + insulting(2_000, 40)],
    )
    assert clean_score < 0.5 <= toxic_score


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_edge_case_scores_are_independent_of_partitioning(spark, request, name):
    model = request.getfixturevalue(name)
    texts = [text for _, text, *_ in EDGE_CASE_ROWS]
    baseline_scores = scores(spark, model, texts, 1)
    assert baseline_scores[:3] == [0, 0, 0] and all(
        0 <= score <= 1 for score in baseline_scores
    )
    assert scores(spark, model, texts, 7) == baseline_scores
    assert (
        0
        <= spark.sql("select string(X'61FF20C3') as text")
        .select(model.score("text"))
        .first()[0]
        <= 1
    )


def test_drop_toxic_preserves_non_toxic_rows(spark, toxicity):
    docs_df = create_docs_df(spark, EDGE_CASE_ROWS + make_doc_rows([insulting(3_000)]))
    filtered_df = drop_toxic(docs_df, toxicity)
    assert filtered_df.dtypes == docs_df.dtypes and sort_rows(
        row[:4] for row in filtered_df.collect()
    ) == sort_rows(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "kind, expected", [(ToxicityModel, [0, 0]), (QualityModel, [1, 0])]
)
def test_training_with_too_few_labels(spark, kind, expected):
    docs_df = create_docs_df(spark, make_doc_rows(["a b", "c", "!", "?"], 0))
    fallback_model = kind.train(
        docs_df, create_df(spark, LABELS_SCHEMA, [(0, 1), (1, 1), (2, 0)])
    )
    assert scores(spark, fallback_model, ["any text", None]) == expected
    minimal_model = kind.train(
        docs_df, create_df(spark, LABELS_SCHEMA, [(0, 1), (1, 1), (2, 0), (3, 0)])
    )
    assert all(
        0 <= score <= 1
        for score in scores(spark, minimal_model, ["any text", "!", None])
    )


def test_sample_is_bounded_and_deduplicated(spark):
    texts = (
        [random_text(n, 10) for n in range(50)]
        + [replace_words(random_text(99, 900), n, n % 2) for n in range(8)]
        + ["", "x", "y"]
    )
    labels = [(n, int(n >= 50)) for n in range(60)] + [
        (59, 0),
        (60, 2),
        (60, None),
        (None, 1),
        (0, 0),
        (999, 0),
    ]
    docs_df, labels = create_docs_df(spark, make_doc_rows(texts, 0) * 2), create_df(
        spark, LABELS_SCHEMA, labels
    )
    full_sample = Sample.draw(docs_df, labels, 100, 10**6)
    assert list(full_sample.labels) == [0] * 50 + [1]
    assert full_sample.weights.sum() == pytest.approx(60)
    assert len(Sample.draw(docs_df, labels, 5, 10**6).labels) <= 6
    assert (
        400
        < sum(
            len(text.encode())
            for text in Sample.draw(docs_df, labels, 100, 500).texts.to_pylist()
        )
        <= 500
    )
