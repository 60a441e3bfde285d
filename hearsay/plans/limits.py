"""Size thresholds that select between query plans. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum number of bytes to broadcast to executors.
BROADCAST_BYTES = Limit("spark.hearsay.broadcastBytes", 32 * 1024 * 1024)

# Maximum number of word list entries or keywords for an inline lookup; larger tables are joined.
INLINE_WORDS = Limit("spark.hearsay.inlineWords", 250_000)

# A join key with more rows than this is salted across several tasks.
HOT_KEY_ROWS = Limit("spark.hearsay.hotKeyRows", 50_000)

# If a campaign's complaints contain more words than this, its themes are fitted in several blocks.
BLOCK_WORDS = Limit("spark.hearsay.blockWords", 500_000)
