"""Test the n-gram language model against a pure-Python modified Kneser-Ney reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from hearsay.llm.language_model import LanguageModel, discounts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    create_docs_df,
    make_doc_rows,
    split_words,
)


def markov_text(seed):
    """Generate text from a first-order Markov chain over the vocabulary."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(seed % 60):
        word_ids.append(
            (word_ids[-1] * 7 * (rng.random() < 0.7) + int(rng.paretovariate(0.8)))
            % 500
        )
    return " ".join(VOCABULARY[word_id] for word_id in word_ids[1:])


TRAINING_TEXTS = [text for _, text, *_ in EDGE_CASE_ROWS] + [
    markov_text(seed) for seed in range(400)
]
HELD_OUT_TEXTS = [markov_text(seed) for seed in range(1_000, 1_040)]


def tokenize_text(text):
    return [*split_words(text, lower=True), " end"]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.raw = Counter(token for text in texts for token in tokenize_text(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = [
                0,
                *discounts([Counter(counts.values())[k] for k in (1, 2, 3, 4)]),
            ]
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(next_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in next_counts.values()
                ),
            )
            for context, next_counts in self.followers.items()
        }

    def grams(self, text):
        padded = [" start"] * (self.order - 1) + tokenize_text(text)
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.raw) + 1)
        if ngram[:-1] not in self.totals:
            return self.chance(ngram[1:])
        count, (total, backoff_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.totals[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * self.chance(ngram[1:])
        ) / total

    def scores(self, text):
        counts = [self.raw[token] for token in tokenize_text(text)]
        smoothed_total = self.raw.total() + 0.1 * (len(self.raw) + 1)
        score = sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))
        unigram_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in counts
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            score,
            10 ** (-score / len(counts)),
        )


def scored(spark, model, texts):
    rows = (
        create_docs_df(spark, make_doc_rows(texts))
        .select("doc_id", model.scores("text"))
        .collect()
    )
    return [scores for _, scores in sorted(rows)]


@pytest.mark.parametrize("order, shard_entries", [(1, 10**7), (3, 3_000), (4, 10**7)])
def test_scores_match_reference_model(spark, as_if_huge, order, shard_entries):
    model = LanguageModel.train(
        create_docs_df(spark, make_doc_rows(TRAINING_TEXTS)),
        order,
        shard_entries=shard_entries,
    )
    reference = ReferenceModel(TRAINING_TEXTS, order)
    texts = [*TRAINING_TEXTS[:40], *HELD_OUT_TEXTS, "never seen " + HELD_OUT_TEXTS[0]]
    assert (model.tokens, model.distinct_tokens) == (
        reference.raw.total(),
        len(reference.raw),
    )
    for text, actual in zip(texts, scored(spark, model, texts), strict=True):
        assert tuple(actual) == pytest.approx(reference.scores(text), rel=1e-9)
    for ngram in reference.grams(HELD_OUT_TEXTS[0])[:3]:
        assert sum(
            reference.chance((*ngram[:-1], token))
            for token in [*reference.raw, " unknown"]
        ) == pytest.approx(1)


def test_saved_model_prefers_natural_word_order(spark, tmp_path):
    docs_df = create_docs_df(
        spark, make_doc_rows(TRAINING_TEXTS[len(EDGE_CASE_ROWS) :])
    )
    model_dir = str(tmp_path / "a model")
    LanguageModel.train(docs_df, folder=model_dir)
    text = " ".join(HELD_OUT_TEXTS)
    forward, backward = scored(
        spark,
        LanguageModel.load(spark, model_dir),
        [text, " ".join(text.split()[::-1])],
    )
    assert (
        forward.score > forward.unigram_score
        and forward.perplexity < backward.perplexity / 2
    )
    with pytest.raises(FileExistsError):
        LanguageModel.train(docs_df, folder=model_dir)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    [scores] = scored(
        spark, LanguageModel.train(create_docs_df(spark, [])), ["two words"]
    )
    assert tuple(scores) == (3, 0, 0, 0, 1)


def test_discounts():
    assert discounts([100, 50, 30, 20]) == pytest.approx([0.5, 1.1, 5 / 3])
    assert discounts([5, 0, 0, 0]) == discounts([100, 1, 50, 1]) == [0.5, 1, 1.5]
