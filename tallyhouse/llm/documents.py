"""Wrap input rows in a struct so that their column names cannot collide with an operator's internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

# Identifies a document even when IDs are null or duplicated. Sorts by ID with nulls last, then by a hash of the text.
KEY = ["id", "variant"]

_MAX_ID = 2**63 - 1


def wrap_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``row`` (a struct of the input columns with its text set to null), ``text`` and the given columns."""
    row = struct("*").withField("text", lit(None).cast("string"))
    return docs.select(
        row.alias("row"), col("text").cast("string").alias("text"), *columns
    )


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Apply :func:`wrap_rows` and add the ``KEY`` columns. Rows with the same ID and text have the same key."""
    doc_id = col("doc_id").cast("long")
    variant = xxhash64(col("text").cast("string"), isnull("text"), isnull(doc_id))
    return wrap_rows(
        docs, coalesce(doc_id, lit(_MAX_ID)).alias("id"), variant.alias("variant")
    )


def unwrap_rows(df: DataFrame, *output_cols: str) -> DataFrame:
    """Restore the input columns and append ``output_cols``, replacing any input column with the same name."""
    row = col("row")
    for name in ("text", *output_cols):
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")
