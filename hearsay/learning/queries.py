"""Query wrappers that run the machine learning jobs on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from hearsay.dataset import Dataset
from hearsay.learning import calibration, classifier, ratings, similarity, topics
from hearsay.plans.scratch import create_scratch_folder
from hearsay.sources.table import Table


def rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often the sign of the word-list score agrees with human ratings, per language."""
    return ratings.agreement(_load_labelled_posts(spark, data_dir))


def learned_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each word's polarity from rated posts, and write the positive and negative words as word lists."""
    polarity = ratings.word_polarity(_load_labelled_posts(spark, data_dir))
    ratings.write_learned_lists(
        polarity, f"{create_scratch_folder(spark, 'learned')}/lists"
    )
    return polarity


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mapping from score to the probability of a positive or negative rating."""
    table = Table(
        spark,
        create_scratch_folder(spark, "calibration"),
        calibration.CALIBRATION_SCHEMA,
    )
    table.replace(calibration.fit_calibration(_load_labelled_posts(spark, data_dir)))
    return table.read()


def calibrated_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's reputation as its expected shares of positive and negative ratings."""
    return calibration.expected_ratings(
        Dataset(spark, data_dir).campaign_scores, score_calibration(spark, data_dir)
    )


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's predicted sentiment and its split (train, test or unlabelled)."""
    dataset = Dataset(spark, data_dir)
    model_path = f"{create_scratch_folder(spark, 'classifier')}/model"
    return classifier.classify_posts(
        dataset.posts, dataset.table("post_ratings"), dataset.lexicon, model_path
    ).predictions


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the themes of each campaign's negative posts, with their sizes and top words."""
    dataset = Dataset(spark, data_dir)
    return topics.complaint_topics(dataset.posts, dataset.campaigns, dataset.lexicon)


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-lexicon words that are similar to lexicon words in usage or spelling."""
    dataset = Dataset(spark, data_dir)
    return similarity.similar_words(dataset.posts, dataset.lexicon)


def _load_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return ratings.labelled_posts(
        dataset.posts, dataset.table("post_ratings"), dataset.lexicon
    )
