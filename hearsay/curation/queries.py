"""Lexicon curation queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearsay.curation import checks
from hearsay.curation.edits import apply_edits, edit_impact
from hearsay.curation.propagation import propagate_polarity
from hearsay.dataset import Dataset
from hearsay.operators.lexicon import Lexicon


def lexicon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each lexicon entry can affect scoring and how often it occurs in posts."""
    dataset = Dataset(spark, data_dir)
    return checks.audit(dataset.posts, dataset.lexicon)


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon's token coverage per language and day."""
    dataset = Dataset(spark, data_dir)
    return checks.coverage(dataset.posts, dataset.lexicon)


def phrase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches of multi-word lexicon entries in each post."""
    dataset = Dataset(spark, data_dir)
    return checks.phrase_matches(dataset.posts, dataset.lexicon)


def word_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each opinion word's impact on each campaign's reputation."""
    return checks.word_influence(Dataset(spark, data_dir).followed_scores)


def lexicon_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's scores before and after applying the lexicon edits."""
    dataset = Dataset(spark, data_dir)
    edited_lexicon = Lexicon(
        apply_edits(dataset.lexicon.entries, dataset.table("lexicon_edits"))
    )
    return edit_impact(
        dataset.posts, dataset.campaigns, dataset.lexicon, edited_lexicon
    )


def polarity_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the polarity of each unlisted word from word co-occurrence."""
    dataset = Dataset(spark, data_dir)
    return propagate_polarity(dataset.posts, dataset.lexicon)
