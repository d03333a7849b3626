"""Corpus-wide counts, and bounded summaries of them that are safe to collect to the driver."""

from collections.abc import Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col

from tallyhouse.llm.kernels.arrays import row_sums, run_bounds
from tallyhouse.llm.kernels.text import byte_ngrams
from tallyhouse.llm.tasks import (
    Columns,
    batch_by_weight,
    map_partitions,
    slice_batch,
    create_small_dataframe,
    step,
)

# Sources and languages are collected to the driver because job settings depend on them. Exceeding this limit raises.
MAX_LABELS = 10_000

# The number of partial counts a task pre-aggregates before emitting them to Spark.
MAX_BUFFERED_COUNTS = 1_500_000


def label_totals(df: DataFrame, label_col: str, amount: str) -> dict[str | None, int]:
    """Return the sum of ``amount`` per label, sorted by code point with nulls last."""
    totals = (
        df.groupBy(label_col)
        .agg(F.sum(amount))
        .orderBy(asc_nulls_last(label_col))
        .take(MAX_LABELS + 1)
    )
    if len(totals) > MAX_LABELS:
        raise ValueError(f"The column {label_col} has more than {MAX_LABELS} values.")
    return dict(totals)


def with_label_values(
    df: DataFrame, label_col: str, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Add the columns of ``schema`` with a null-safe join to one ``(label, *values)`` record per label."""
    lookup_table = create_small_dataframe(
        df.sparkSession, records, f"_label string, {schema}"
    )
    return df.join(
        broadcast(lookup_table), col(label_col).eqNullSafe(col("_label"))
    ).drop("_label")


def iter_partial_counts(
    chunks: Iterable[tuple[Hashable, np.ndarray]],
) -> Iterator[tuple[Hashable, np.ndarray, np.ndarray]]:
    """Yield partial counts of labelled values as ``(label, distinct values, counts)``."""
    chunk_counts = (
        (label, *np.unique(values, return_counts=True)) for label, values in chunks
    )
    for buffered in batch_by_weight(
        chunk_counts, lambda chunk: len(chunk[1]), MAX_BUFFERED_COUNTS
    ):
        for label in dict.fromkeys(chunk[0] for chunk in buffered):
            values, counts = map(
                np.concatenate,
                zip(*(chunk[1:] for chunk in buffered if chunk[0] == label)),
            )
            order = np.argsort(values, kind="stable")
            runs = run_bounds(values[order])
            yield label, values[order[runs[:-1]]], row_sums(counts[order], runs)


@step
def count_byte_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count byte n-grams in ``(lang, text)`` rows as ``(lang, ngram, occurrences)``. ``lang`` must not be null."""
    if not 1 <= order <= 7:
        raise ValueError("An n-gram must have from 1 to 7 bytes.")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        ngram_chunks = (
            (lang, byte_ngrams(chunk["text"], order)[0])
            for batch in batches
            for lang in batch["lang"].unique().to_pylist()
            for chunk in slice_batch(batch.filter(pc.equal(batch["lang"], lang)))
        )
        for lang, ngrams, occurrences in iter_partial_counts(ngram_chunks):
            yield pa.repeat(lang, len(ngrams)), ngrams, occurrences

    partial_counts = map_partitions(
        texts, count_partition, "lang string, ngram long, occurrences long"
    )
    return partial_counts.groupBy("lang", "ngram").agg(
        F.sum("occurrences").alias("occurrences")
    )


def frequency_cutoffs(df: DataFrame, *limits: int) -> list[int]:
    """For each limit, return the smallest cutoff such that at most ``limit`` rows have ``occurrences`` above it.

    The collected histogram is small: counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    histogram = sorted(df.groupBy("occurrences").count().collect(), reverse=True)
    cumulative_rows = np.cumsum([count for _, count in histogram])
    cutoffs = [*(occurrences for occurrences, _ in histogram), 0]
    return [
        cutoffs[np.searchsorted(cumulative_rows, limit, side="right")]
        for limit in limits
    ]
