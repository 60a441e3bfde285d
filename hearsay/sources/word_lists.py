"""Read and write word lists as UTF-8 text files, one entry per line, in ``<path>/lang=<code>/kind=<kind>/``."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearsay.plans.shaping import create_empty_df
from hearsay.sources import schemas


def read_word_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of every word list as a ``(lang, kind, word)`` row, exactly as written."""
    lines = spark.read.schema("word string, lang string, kind string").text(path)
    return (
        lines.select("lang", "kind", "word")
        if lines.inputFiles()
        else create_empty_df(spark, schemas.LEXICON)
    )


def read_list_files(
    spark: SparkSession, paths: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Like ``read_word_lists``, but read from explicit file paths keyed by ``(lang, kind)``."""
    dfs = (
        spark.read.text(path).select(
            lit(lang).alias("lang"), lit(kind).alias("kind"), col("value").alias("word")
        )
        for (lang, kind), path in paths.items()
    )
    return reduce(DataFrame.unionByName, dfs)


def write_word_lists(entries: DataFrame, path: str) -> None:
    """Write word lists to a new directory, one entry per line. Entries containing line breaks are dropped."""
    lines = entries.select("lang", "kind", "word").filter(~col("word").rlike(r"[\n\r]"))
    lines.hint("rebalance", "lang", "kind").write.partitionBy("lang", "kind").text(path)
