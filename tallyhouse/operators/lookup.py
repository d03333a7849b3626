"""Many-to-one joins that handle key skew on the large side.

A hot key's rows are distributed across several salt buckets, and the join uses both the key and the salt.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, zeroifnull

from tallyhouse.operators.frames import estimate_input_bytes, union_all
from tallyhouse.operators.sieve import Sieve
from tallyhouse.session import (
    broadcast_threshold,
    thread_safe_cached_property,
    shuffle_partitions,
)
from tallyhouse.sources.scratch import stage

SALT_COLUMN = "_lane"

# Maximum number of keys to salt. This covers every key with at least 0.1% of the rows.
MAX_HOT_KEYS = 1000

# A key holding every row would get this many salt buckets per shuffle partition, to even out the hash distribution.
SALTS_PER_PARTITION = 4

# Input bytes per frequent-items sketch. A single task merges all sketches, so their number is capped.
BYTES_PER_SKETCH = 32 << 20
MIN_SKETCHES, MAX_SKETCHES = 8, 2000

# A join's hash table cannot spill, so the build side is limited to this many on-disk bytes per shuffle partition.
MAX_HASH_JOIN_BYTES = 16 << 20


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the total input size of ``table`` is within the session's broadcast threshold."""
    return estimate_input_bytes(table) <= broadcast_threshold(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``table`` is small enough. It must have no more rows than its inputs."""
    return broadcast(table) if fits_broadcast(table) else table


def hint_hash_join_if_small(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, which avoids sorting the other side, if each partition of ``table`` is small."""
    fits_hash_join = estimate_input_bytes(
        table
    ) <= MAX_HASH_JOIN_BYTES * shuffle_partitions(table.sparkSession)
    return (
        table.hint("shuffle_hash")
        if fits_hash_join and not fits_broadcast(table)
        else table
    )


def materialize_for_size_check(table: DataFrame) -> DataFrame:
    """Materialize a table that is usually much smaller than its inputs, so size checks see its actual size."""
    return table if fits_broadcast(table) else stage(table)


class HotKeySalter:
    """Assigns each hot key in ``rows`` a number of salt buckets proportional to its frequency.

    Frequencies come from a frequent-items sketch, computed lazily in a single pass that shuffles no
    rows. If ``rows`` has one row per key, the ``counts`` column can supply them instead. They affect
    only how evenly a join is distributed, never its result.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], counts: str | None = None):
        self._rows = rows
        self._counts = counts
        self._hash = f"xxhash64({', '.join(keys)})"

    def _commonest(self) -> tuple[int, list]:
        """Return the total row count and the ``(hash, count)`` pairs of the most frequent keys."""
        if self._counts:
            top_keys = (
                self._rows.selectExpr(self._hash, self._counts)
                .orderBy(desc(self._counts))
                .take(MAX_HOT_KEYS)
            )
            return self._rows.agg(zeroifnull(F.sum(self._counts))).first()[0], top_keys
        num_sketches = min(
            max(estimate_input_bytes(self._rows) // BYTES_PER_SKETCH, MIN_SKETCHES),
            MAX_SKETCHES,
        )
        hashes = self._rows.selectExpr(f"{self._hash} AS key").coalesce(num_sketches)
        return hashes.selectExpr(
            "count(*)", f"approx_top_k(key, {MAX_HOT_KEYS}, {4 * MAX_HOT_KEYS})"
        ).first()

    @thread_safe_cached_property
    def _lanes(self) -> str:
        spark = self._rows.sparkSession
        total_rows, top_keys = self._commonest()
        rows_per_salt = max(
            total_rows / (SALTS_PER_PARTITION * shuffle_partitions(spark)), 1
        )
        hashes_by_num_salts = defaultdict(list)
        for key_hash, row_count in top_keys:
            if row_count > rows_per_salt:
                hashes_by_num_salts[math.ceil(row_count / rows_per_salt)].append(
                    f"{key_hash}L"
                )
        cases = [
            f"WHEN {self._hash} IN ({', '.join(hashes)}) THEN {num_salts}"
            for num_salts, hashes in hashes_by_num_salts.items()
        ]
        return f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1"

    def deal(self, rows: DataFrame, row_id: Sequence[str]) -> DataFrame:
        """Salt the large side by hashing each row into one of its key's salt buckets."""
        return rows.selectExpr(
            "*", f"pmod(hash({', '.join(row_id)}), {self._lanes}) AS {SALT_COLUMN}"
        )

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row of the small side across all of its key's salt buckets."""
        return table.selectExpr(
            "*", f"explode(sequence(0, {self._lanes} - 1)) AS {SALT_COLUMN}"
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_id: Sequence[str] = ("row_no",),
    hot_keys: HotKeySalter | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``table``, which has one or a few rows per key.

    A table within the broadcast threshold is broadcast. Otherwise hot keys are salted by hashing
    ``row_id``. If ``rows`` is expensive to compute twice, pass ``hot_keys`` built from a cheaper DataFrame
    with the same key distribution.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    hot_keys = hot_keys or HotKeySalter(rows, keys)
    return (
        hot_keys.deal(rows, row_id)
        .join(hot_keys.copy(table), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most ``rows`` with no match in the materialized ``table`` before a shuffled inner or semi join."""
    return (
        Sieve.of(table, keys).caught(rows)
        if _needs_bloom_filter(rows, table, keys)
        else rows
    )


def anti_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti join two materialized tables, shuffling only the ``rows`` whose key may be in ``table``."""
    if not _needs_bloom_filter(rows, table, keys):
        return rows.join(table, list(keys), "left_anti")
    bloom_filter = Sieve.of(table, keys)
    return bloom_filter.missed(rows).unionByName(
        bloom_filter.caught(rows).join(table, list(keys), "left_anti")
    )


def sparse_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: HotKeySalter,
    filter_keys: Sequence[str],
) -> DataFrame:
    """Run a :func:`lookup` where few ``rows`` match, shuffling only those that pass a Bloom filter.

    Both sides are read twice, so they should be materialized. ``filter_keys`` are the join keys, or coarser
    expressions derived from them.
    """
    if not _needs_bloom_filter(rows, table, filter_keys):
        return lookup(rows, table, keys, how, hot_keys=hot_keys)
    bloom_filter = Sieve.of(table, filter_keys)
    joined = lookup(bloom_filter.caught(rows), table, keys, how, hot_keys=hot_keys)
    return (
        union_all([joined, bloom_filter.missed(rows)])
        if how in ("left", "left_anti")
        else joined
    )


def _needs_bloom_filter(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``table`` is too large to broadcast and the key types match on both sides.

    Equal values of different types hash differently, so keys with mismatched types cannot be prefiltered.
    """
    return (
        not fits_broadcast(table)
        and rows.selectExpr(*keys).dtypes == table.selectExpr(*keys).dtypes
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: Sequence[str],
    right_id: Sequence[str],
) -> DataFrame:
    """Inner join two materialized tables that may have hot keys on either or both sides.

    Each side salts its own hot keys and is replicated across the other side's salt buckets.
    """
    if fits_broadcast(left) and fits_broadcast(right):
        return left.join(right, list(keys))
    left_salter = HotKeySalter(left, keys)
    right_salter = HotKeySalter(right, keys)
    left = right_salter.copy(
        left_salter.deal(left, left_id).withColumnRenamed(SALT_COLUMN, "_left_lane")
    )
    right = right_salter.deal(
        left_salter.copy(right).withColumnRenamed(SALT_COLUMN, "_left_lane"), right_id
    )
    return left.join(right, [*keys, "_left_lane", SALT_COLUMN]).drop(
        "_left_lane", SALT_COLUMN
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that runs an inner :func:`lookup` of the materialized ``rows`` against a table.

    If ``rows`` is large, it is salted, shuffled and sorted once and then cached, so each join shuffles only
    the table. Spark recomputes lost cache partitions from storage.
    """
    if fits_broadcast(rows):
        yield lambda table: rows.join(broadcast_if_small(table), list(keys))
        return
    salter = HotKeySalter(rows, keys)
    join_keys = [*keys, SALT_COLUMN]
    partitioned = salter.deal(rows, row_id).repartition(
        shuffle_partitions(rows.sparkSession), *join_keys
    )
    cached = partitioned.sortWithinPartitions(*join_keys).persist()
    try:
        yield lambda table: cached.join(salter.copy(table), join_keys).drop(SALT_COLUMN)
    finally:
        cached.unpersist()
