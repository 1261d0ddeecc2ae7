"""Column expressions for document tables, which have at least `doc_id` and `text` columns.

All operators treat null text as an empty string. None assumes that ids are non-null or unique.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the full text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest used to compare content."""
    # Make the join key non-nullable, or Spark would evaluate it again in a null filter.
    return coalesce(unhex(sha2(content, 256)), lit(b""))


def document_key() -> Column:
    """Return a document join key that also distinguishes texts with duplicate or null ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def replace_text(docs: DataFrame, condition: Column, new_text: Column) -> DataFrame:
    """Replace `text` where `condition` is true, and update `n_chars` if that column exists."""
    result = docs.withColumn("text", when(condition, new_text).otherwise(col("text")))
    if "n_chars" not in docs.columns:
        return result
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return result.withColumn(
        "n_chars", when(condition, length).otherwise(col("n_chars"))
    )
