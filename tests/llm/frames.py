"""Small test DataFrames for the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stargrove.runtime.bounded import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row doc_key verdict lines dropped batch fingerprint label blocks host template marks spans "
    "words ids token encoding leaf tile digest payload stretch key_hash count draw a.b"
).split()


def documents(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a DataFrame from the rows, adding ``CONFLICTING_COLUMNS`` to catch name collisions."""
    df = create_local_dataframe(spark, rows, schema)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))
