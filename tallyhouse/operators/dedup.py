"""Deduplicate rows by key.

Spark plans a filter on ``row_number`` as a window group limit before the shuffle, so each input task
emits at most one row per key, regardless of how many duplicates it holds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tallyhouse.operators.lookup import fits_broadcast
from tallyhouse.operators.sieve import Sieve


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows for each key, ranked by ``order``.

    ``n`` should not exceed spark.sql.optimizer.windowGroupLimitThreshold (1,000 by default),
    above which Spark no longer applies the per-key limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).filter(f"_place <= {n}").drop("_place")


def keep_first(
    rows: DataFrame, keys: Sequence[str], arrival: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Return the earliest row for each key, based on the ``arrival`` columns."""
    return top_n_per_key(rows, keys, arrival)


def keep_last(
    rows: DataFrame, keys: Sequence[str], arrival: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Return the latest row for each key, based on the ``arrival`` columns."""
    return top_n_per_key(rows, keys, [desc(name) for name in arrival])


def keep_last_stored(
    rows: DataFrame, keys: Sequence[str], arrival: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Like :func:`keep_last`, for input that is cheap to rescan. Avoids shuffling rows whose key is unique."""
    if fits_broadcast(rows):
        return keep_last(rows, keys, arrival)
    duplicate_filter = Sieve.of_frequent(rows, keys, 2)
    return duplicate_filter.missed(rows).unionByName(
        keep_last(duplicate_filter.caught(rows), keys, arrival)
    )
