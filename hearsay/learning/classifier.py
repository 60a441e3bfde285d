"""A sentiment classifier (positive, neutral or negative) trained on human-labelled posts."""

import json
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    concat,
    concat_ws,
    count,
    least,
    lit,
    pmod,
    size,
    when,
    xxhash64,
    zip_with,
)

from hearsay.functions.scores import tone
from hearsay.learning.ratings import SENTIMENT_LABELS, labels
from hearsay.operators.languages import filter_scorable
from hearsay.operators.lexicon import OPINION_CLASSES, STOP, Lexicon
from hearsay.operators.scoring import distinct_posts, score_selected_posts
from hearsay.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from hearsay.sources.files import Folder

_LOG = logging.getLogger(__name__)

# Labelled posts whose id is a multiple of this are held out of training.
HOLDOUT_MODULUS = 5

# Maximum number of training examples. This also bounds the vocabulary size.
MAX_EXAMPLES = 2_000_000

_ROWS_PER_TASK = 50_000
_UNLIMITED = 2**31 - 1

# L2 penalty strength, in rows. It acts as a fixed prior, so its effect shrinks as the training set grows.
_PRIOR_ROWS = 10.0


@dataclass(frozen=True)
class Classification:
    """Predictions for all posts, with the test accuracy of the model and the word-list baseline (sign of the score)."""

    predictions: DataFrame
    test_posts: int
    accuracy: float | None
    word_list_accuracy: float | None


def classify_posts(
    posts: DataFrame,
    ratings: DataFrame,
    lexicon: Lexicon,
    model_path: str,
    max_examples: int = MAX_EXAMPLES,
) -> Classification:
    """Fit a model on the training split of the labelled posts, save it, and apply the saved model to all posts."""
    split = when(col("post_id") % HOLDOUT_MODULUS == 0, "test").otherwise("train")
    labelled = materialize(labels(ratings).withColumn("role", split))
    train(
        score_selected_posts(posts, labelled.filter(col("role") == "train"), lexicon),
        max_examples,
    ).save(model_path)

    raw_predictions = predict(
        PipelineModel.load(model_path), lexicon.score(filter_scorable(posts))
    )
    deduplicated = distinct_posts(
        raw_predictions.select("post_id", "lang", "predicted", "score")
    )
    predictions = deduplicated.join(labelled, "post_id", "left").fillna(
        {"role": "unlabelled"}
    )
    test_label = when(col("role") == "test", col("label"))
    predictions, metrics = materialize_with_metrics(
        predictions.select("post_id", "lang", "role", "predicted", "label", "score"),
        test_posts=count(test_label),
        accuracy=avg((test_label == col("predicted")).cast("double")),
        word_list_accuracy=avg((test_label == tone(col("score"))).cast("double")),
    )
    _LOG.info(
        "on %(test_posts)d test posts: model accuracy %(accuracy)s, word lists %(word_list_accuracy)s",
        metrics,
    )
    Folder(posts.sparkSession, model_path).overwrite_text(
        "accuracy.json", json.dumps(metrics)
    )
    return Classification(predictions.drop("label", "score"), **metrics)


def train(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> PipelineModel:
    """Fit a logistic regression to convergence on lexicon-classified posts with a ``label`` column.

    Larger inputs are hash-sampled down to about ``max_examples`` posts. The vocabulary includes every term found
    in at least two examples. With no examples, the model always predicts neutral.
    """
    target = array_position(lit(list(SENTIMENT_LABELS)), col("label")) - 1
    examples, num_examples = materialize_with_count(
        labelled.select(
            "post_id", _feature_terms().alias("terms"), target.alias("target")
        )
    )
    if num_examples > max_examples:
        examples, num_examples = materialize_with_count(
            examples.filter(pmod(xxhash64("post_id"), num_examples) < max_examples)
        )
    if num_examples == 0:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")]
        )
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="features",
        binary=True,
        minDF=min(num_examples, 2),
        vocabSize=_UNLIMITED,
    )
    regression = LogisticRegression(
        labelCol="target",
        rawPredictionCol="",
        probabilityCol="",
        family="multinomial",
        regParam=_PRIOR_ROWS / num_examples,
        standardization=False,
        maxIter=_UNLIMITED,
        tol=1e-4,
    )
    # Partition and sort deterministically so that the model does not depend on input order.
    sorted_examples = examples.repartition(
        num_examples // _ROWS_PER_TASK + 1, "post_id"
    ).sortWithinPartitions("post_id")
    return Pipeline(stages=[vectorizer, regression]).fit(sorted_examples)


def predict(model: PipelineModel, classified: DataFrame) -> DataFrame:
    """Add a ``predicted`` label column to posts that a ``Lexicon`` has classified."""
    predicted_label = lit(list(SENTIMENT_LABELS))[col("prediction").cast("int")]
    predictions = model.transform(classified.withColumn("terms", _feature_terms()))
    return predictions.select(*classified.columns, predicted_label.alias("predicted"))


def _feature_terms() -> Column:
    """Build a post's feature terms: unigrams, opinion word counts, and (preceding token, opinion class) bigrams.

    Scoring drops negations as stop words. Pairing each opinion word's polarity with the preceding token lets the
    model learn which words negate an opinion. Every post includes the empty term as a placeholder.
    """

    def build_unigram(token: Column, word_class: Column) -> Column:
        return when(word_class != STOP, concat_ws(" ", "lang", token)).otherwise("")

    def build_opinion_bigram(token: Column, next_class: Column) -> Column:
        return when(
            next_class.isin(*OPINION_CLASSES), concat_ws(" ", "lang", token, next_class)
        ).otherwise("")

    positives = col("positives")
    negatives = col("negatives")
    count_features = {
        "positives": least(positives, lit(3)),
        "negatives": least(negatives, lit(3)),
        "tone": tone(positives - negatives),
    }
    return concat(
        zip_with("tokens", "classes", build_unigram),
        zip_with(
            "tokens", F.slice("classes", 2, size("classes")), build_opinion_bigram
        ),
        array(
            lit(""),
            *(
                concat_ws("=", lit(name), value)
                for name, value in count_features.items()
            ),
        ),
    )
