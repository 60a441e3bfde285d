"""Jobs that publish word lists as tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from hearsay.curation.edits import apply_edits
from hearsay.operators.languages import LANGUAGES
from hearsay.operators.lexicon import Lexicon
from hearsay.sources import schemas
from hearsay.sources.table import Table
from hearsay.sources.word_lists import read_word_lists


def load_word_lists(
    spark: SparkSession,
    lists_folder: str,
    table_path: str,
    languages: Sequence[str] = LANGUAGES,
) -> Table:
    """Load word list files into a deduplicated table, with counts in ``copies``. Raise if a list is missing."""
    entries = Lexicon(read_word_lists(spark, lists_folder)).require(languages).entries
    table = Table(spark, table_path, f"{schemas.LEXICON}, copies long")
    table.replace(
        entries.groupBy("lang", "kind", "word").agg(count("*").alias("copies"))
    )
    return table


def publish_edited_lists(
    entries: DataFrame, edits: DataFrame, table_path: str
) -> Table:
    """Merge curator edits into the entries and publish the result. The operation is idempotent."""
    table = Table(
        entries.sparkSession, table_path, f"{schemas.LEXICON}, edited_at timestamp"
    )
    table.replace(apply_edits(entries, edits))
    return table
