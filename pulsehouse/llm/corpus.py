"""Corpus input tables and helpers for joining results back to documents."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.sources.inputs import InputSource

DOCUMENTS = InputSource(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = InputSource("benchmark", "item_id bigint, text string")
LABELS = InputSource("labels", "doc_id bigint, quality int, toxic int")

DOCUMENT_KEY_TYPE = "struct<doc_id long, text_hash long>"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_key() -> Column:
    """Return a key that identifies a document even if ids are null or duplicated. It sorts by id, nulls first.

    The fields are nullable to match the schema of a stored key. Otherwise a join between the two would partition
    on a cast of the key, and a subsequent groupBy on the key would shuffle every text again.
    """
    return F.struct("doc_id", F.xxhash64("text")).cast(DOCUMENT_KEY_TYPE)


def word_count() -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for a null text."""
    return F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in the given fold of a hash split on id. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_training_rows(
    df: DataFrame, hash_columns: Sequence[str], size: int
) -> DataFrame:
    """Return up to `size` rows with the smallest hash of `hash_columns`.

    Rows are pre-filtered on the hash. Otherwise every task would send `size` rows to the task that applies the limit.
    """
    row_hash = F.xxhash64(*hash_columns)
    fraction = (2 * size + 50) / max(df.count(), 1)
    return df.where(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `results` to `docs` on its `document` column, which holds a `document_key`.

    Each input row is nested in the struct `row` so that its column names cannot collide with those of `results`.
    """
    return docs.select(
        F.struct("*").alias("row"), document_key().alias("document")
    ).join(results, "document", how)


def unpack_rows(joined_df: DataFrame, **columns: Column) -> DataFrame:
    """Extract the input rows from the output of `join_document_results`, adding or replacing `columns`."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    temp_column = f"row_{uuid.uuid4().hex}"
    return joined_df.select(row.alias(temp_column)).select(f"{temp_column}.*")


def deduplicate_documents(joined_df: DataFrame) -> DataFrame:
    """Keep one row per document: the one whose columns other than `text` sort first when cast to a string."""
    value_columns = [name for name in joined_df.columns if name != "document"]
    first_row = F.min_by(
        F.struct(*value_columns), F.col("row").dropFields("text").cast("string")
    )
    return (
        joined_df.groupBy("document")
        .agg(first_row.alias("first"))
        .select("document", "first.*")
    )
