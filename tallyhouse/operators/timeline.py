"""Per-key time-range queries that avoid pairwise joins and sorting a whole key in one task.

Rows are first aggregated into *ticks*, one per key and second, which collapses ties and duplicates.
The ticks are then partitioned into time slices that overlap their neighbours, so a window over one
slice has all the rows it needs. Range totals are differences of running sums, which keeps the
work linear however dense the range is. Times are whole seconds in the column ``t``.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    greatest,
    last,
    least,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.temporal import DAY
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.lookup import (
    fits_broadcast,
    lookup,
    prefilter_by_keys,
    materialize_for_size_check,
)
from tallyhouse.operators.sieve import Sieve

# Ratio of a slice's width to its two overlap margins combined. Limits duplicated ticks to an eighth.
SLICE_TO_MARGIN_RATIO = 8

# Maximum number of periods in a history scan filter. The closest periods are merged first.
MAX_PERIODS = 32


class Timeline:
    """Window expressions over ticks that look up to ``before`` seconds back and ``after`` seconds ahead."""

    def __init__(self, keys: Sequence[str], before: int, after: int):
        self._keys = list(keys)
        self._before = before
        self._after = after
        self._width = SLICE_TO_MARGIN_RATIO * max(before + after, 1)
        self._slices = Window.partitionBy(*keys, "_slice")

    def _slice_at(self, offset: int) -> str:
        return f"floor((t + {offset}) / {self._width})"

    def split(self, ticks: DataFrame) -> DataFrame:
        """Replicate each tick into every slice that covers it, including overlap margins."""
        slices = (
            f"sequence({self._slice_at(-self._after)}, {self._slice_at(self._before)})"
        )
        return ticks.selectExpr("*", f"explode({slices}) AS _slice")

    def rejoin(self, ticks: DataFrame) -> DataFrame:
        """Drop the overlap duplicates once the window expressions have been added."""
        return ticks.filter(f"_slice = {self._slice_at(0)}").drop("_slice")

    def crowded(self, df: DataFrame, min_count: int) -> DataFrame:
        """Filter materialized ``df`` to slices of ``min_count`` or more rows, margins included. May keep extra rows."""
        bloom_filter = Sieve.of_frequent(
            self.split(df), [*self._keys, "_slice"], min_count
        )
        return bloom_filter.caught(
            df.withColumn("_slice", expr(self._slice_at(0)))
        ).drop("_slice")

    def _until(self, offset: int):
        return self._slices.orderBy("t").rangeBetween(Window.unboundedPreceding, offset)

    def total(self, value: Column | str, start: int, end: int) -> Column:
        """Return the sum of ``value`` from ``t + start`` to ``t + end`` inclusive, or 0 if there are no values."""
        running_sum = F.sum(value)
        return zeroifnull(running_sum.over(self._until(end))) - zeroifnull(
            running_sum.over(self._until(start - 1))
        )

    def total_from_here(self, value: str, end: int) -> Column:
        """Return ``total(value, 0, end)``, excluding ticks in the same second that sort earlier."""
        preceding_window = self._slices.orderBy("t").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.sum(value).over(self._until(end)) - zeroifnull(
            F.sum(value).over(preceding_window)
        )

    def latest(self, value: str, start: int, end: int) -> Column:
        """Return the struct ``(t, value)`` of the last tick in the range with a non-null ``value``, if any."""
        candidate = last(_timestamped_value(value), ignorenulls=True).over(
            self._until(end)
        )
        return when(candidate["t"] >= expr(f"t + {start}"), candidate)

    def earliest(self, value: str, start: int, end: int) -> Column:
        """Return the struct ``(t, value)`` of the first tick in the range with a non-null ``value``, if any."""
        descending_window = self._slices.orderBy(desc("t")).rangeBetween(
            Window.unboundedPreceding, -start
        )
        candidate = last(_timestamped_value(value), ignorenulls=True).over(
            descending_window
        )
        return when(candidate["t"] <= expr(f"t + {end}"), candidate)

    def answer(
        self,
        probes: DataFrame,
        probe_id: str,
        ticks: DataFrame,
        window_exprs: Mapping[str, Column],
    ) -> DataFrame:
        """Range join ``probes`` to ``ticks``, adding ``window_exprs`` evaluated at each probe's key and ``t``.

        ``ticks`` must have one row per key and ``t``. Probes are deduplicated on those columns for the
        evaluation, so a window never has more than two rows per second.
        """
        join_keys = [*self._keys, "t"]
        probe_ticks = (
            probes.select(join_keys).distinct().withColumn("_is_asked", lit(True))
        )
        results = self.rejoin(
            self.split(union_all([ticks, probe_ticks])).withColumns(dict(window_exprs))
        ).filter("_is_asked")
        return lookup(
            probes,
            results.select(*join_keys, *window_exprs),
            join_keys,
            "inner",
            [probe_id],
        )


def _timestamped_value(value: str) -> Column:
    return expr(f"if({value} IS NULL, NULL, struct(t, {value} AS value))")


class Burst(NamedTuple):
    """A burst threshold: at least ``rows`` rows for one key within ``seconds``, bounds inclusive."""

    rows: int
    seconds: int


def count_bursts(
    ticks: DataFrame, keys: Sequence[str], bursts: Mapping[str, Burst]
) -> DataFrame:
    """Add a column per named burst threshold with the number of bursts covering each tick, or 0 if none do.

    ``ticks`` must have the keys, ``t`` and a row count ``n``; a second may be split over several
    ticks. A row starts one burst if the time window beginning at that row contains enough rows.
    """
    max_seconds = max(burst.seconds for burst in bursts.values())
    timeline = Timeline(keys, max_seconds, max_seconds)
    start_counts = {
        name: greatest(
            lit(0),
            least("n", timeline.total_from_here("n", burst.seconds) - (burst.rows - 1)),
        )
        for name, burst in bursts.items()
    }
    overlap_counts = {
        name: timeline.total(name, -burst.seconds, 0) for name, burst in bursts.items()
    }
    return timeline.rejoin(
        timeline.split(ticks).withColumns(start_counts).withColumns(overlap_counts)
    )


def time_bucket(time_expr: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``time_expr``."""
    return expr(f"floor(({time_expr}) / {bucket_seconds})")


def get_covering_periods(
    df: DataFrame, before: int = 0, after: int = 0
) -> list[tuple[int, int]]:
    """Return inclusive ranges of ``t`` that cover every row, padded by ``before`` and ``after`` seconds.

    There are at most ``MAX_PERIODS`` ranges. Only distinct days are collected, so driver memory stays bounded.
    """
    days = sorted(
        day for (day,) in df.select(time_bucket("t", DAY)).distinct().collect()
    )
    gaps = [
        (earlier, later) for earlier, later in pairwise(days) if later - earlier > 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_PERIODS - 1]
    )
    starts = [*days[:1], *(later for _, later in widest_gaps)]
    ends = [*(earlier for earlier, _ in widest_gaps), *days[-1:]]
    return [
        (start * DAY - before, (end + 1) * DAY - 1 + after)
        for start, end in zip(starts, ends)
    ]


def filter_to_recent_periods(
    history: DataFrame, recent: DataFrame, before: int = 0, after: int = 0
) -> DataFrame:
    """Filter ``history`` to the periods covered by ``recent``.

    The predicates are pushed down to the Parquet scan, so a late-arriving row adds only its own day, not all days since.
    """
    periods = get_covering_periods(recent, before, after)
    return history.filter(
        " OR ".join(f"t >= {start} AND t <= {end}" for start, end in periods) or "false"
    )


def filter_near_recent_rows(
    history: DataFrame,
    recent: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    row_id: Sequence[str],
) -> DataFrame:
    """Filter ``history`` to rows within ``tolerance`` seconds of a recent row with the same key. May keep extra rows.

    Times are matched on buckets of ``tolerance`` seconds to avoid a pairwise join. ``precedes_recent`` is true
    at least for rows up to ``tolerance`` seconds before a recent row, and only for rows whose next
    ``tolerance`` seconds are also in the result.
    """
    bucket = time_bucket("t", tolerance)
    candidates = filter_to_recent_periods(
        history, recent, 2 * tolerance, 2 * tolerance
    ).withColumn("_cell", bucket)
    if not fits_broadcast(recent):
        recent = filter_to_recent_periods(
            recent, candidates, 2 * tolerance, 2 * tolerance
        )
    buckets = recent.select(
        *keys, bucket.alias("_cell"), expr("explode(array(-1, 0, 1)) AS _step")
    )
    target_buckets = buckets.groupBy(*keys, expr("_cell + _step AS _cell")).agg(
        expr("min(_step) <= 0 AS precedes_recent")
    )
    target_buckets = materialize_for_size_check(target_buckets)
    join_keys = [*keys, "_cell"]
    return lookup(
        prefilter_by_keys(candidates, target_buckets, join_keys),
        target_buckets,
        join_keys,
        "inner",
        row_id,
    ).drop("_cell")


def with_session_start(buckets: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add ``session_start``. A session ends after more than ``gap`` seconds of inactivity.

    ``buckets`` must have one row per key and ``time_bucket(first_t, gap)``, ending at ``last_t``.
    A key's bucket count is bounded by its time span, not its row count, so one window partition per key is safe.
    """
    window = Window.partitionBy(*keys).orderBy("first_t")
    previous_end = F.max("last_t").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = expr(f"if(_reached IS NULL OR first_t - _reached > {gap}, first_t, NULL)")
    with_previous_end = buckets.withColumn("_reached", previous_end)
    return with_previous_end.withColumn(
        "session_start", F.max(start).over(window)
    ).drop("_reached")
