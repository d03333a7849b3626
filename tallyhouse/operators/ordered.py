"""Running totals and lag/lead for keys with too many rows for a single task.

Rows are range-partitioned by key and sort order, which splits a large key into consecutive blocks.
Window functions run within each block. Values carried over from the key's other blocks come from a
summary with one row per block of each key that was split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    greatest,
    lag,
    lead,
    spark_partition_id,
    zeroifnull,
)

from tallyhouse.sources.scratch import stage

BLOCK_COLUMN = "_block"


class BlockedWindow:
    """Window functions partitioned by ``keys`` and sorted by ``order``, which must have no ties within a key.

    Call :meth:`split` once; the other methods take its result, or any subset of its rows.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[Column | str]):
        self._keys = list(keys)
        self._order = list(order)
        self._in_block = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)
        self._blocks_of_key = Window.partitionBy(*keys)
        self._across_blocks = self._blocks_of_key.orderBy(BLOCK_COLUMN)

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to a block. Range boundaries are non-deterministic, so the result is materialized."""
        return stage(
            df.repartitionByRange(*self._keys, *self._order).withColumn(
                BLOCK_COLUMN, spark_partition_id()
            )
        )

    def _with_carry(
        self, blocks: DataFrame, summaries: DataFrame, carry_cols: dict[str, Column]
    ) -> DataFrame:
        # Each range boundary splits at most one key, so there are at most two carry rows per shuffle partition.
        spans_blocks = count("*").over(self._blocks_of_key) > 1
        carry_df = summaries.withColumns(carry_cols | {"_is_cut": spans_blocks}).filter(
            "_is_cut"
        )
        join_keys = [*self._keys, BLOCK_COLUMN]
        return blocks.join(
            broadcast(carry_df.select(*join_keys, *carry_cols)), join_keys, "left"
        )

    def with_running_total(
        self, blocks: DataFrame, weight: Column, running_col: str, total_col: str
    ) -> DataFrame:
        """Add the inclusive running sum of ``weight`` as ``running_col`` and its per-key total as ``total_col``."""
        preceding_blocks = self._across_blocks.rowsBetween(
            Window.unboundedPreceding, -1
        )
        summaries = blocks.groupBy(*self._keys, BLOCK_COLUMN).agg(
            F.sum(weight).alias("_weight")
        )
        carry_cols = {
            "_earlier": F.sum("_weight").over(preceding_blocks),
            "_overall": F.sum("_weight").over(self._blocks_of_key),
        }
        running_window = self._in_block.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        block_window = self._in_block.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            running_col: F.sum(weight).over(running_window) + zeroifnull("_earlier"),
            total_col: coalesce("_overall", F.sum(weight).over(block_window)),
        }
        return (
            self._with_carry(blocks, summaries, carry_cols)
            .withColumns(totals)
            .drop(*carry_cols)
        )

    def _with_neighbour(
        self, blocks: DataFrame, value_col: str, output_col: str, towards, away
    ) -> DataFrame:
        boundary_rows = blocks.withColumn(
            "_beyond", away(BLOCK_COLUMN).over(self._in_block)
        ).filter("_beyond IS NULL")
        carry_cols = {"_carried": towards(value_col).over(self._across_blocks)}
        adjacent_value = coalesce(towards(value_col).over(self._in_block), "_carried")
        return (
            self._with_carry(blocks, boundary_rows, carry_cols)
            .withColumn(output_col, adjacent_value)
            .drop(*carry_cols)
        )

    def with_previous(
        self, blocks: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the previous row's value (lag), or null for a key's first row. ``value_col`` must not contain nulls."""
        return self._with_neighbour(
            blocks, value_col, output_col, towards=lag, away=lead
        )

    def with_next(
        self, blocks: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the next row's value (lead), or null for a key's last row. ``value_col`` must not contain nulls."""
        return self._with_neighbour(
            blocks, value_col, output_col, towards=lead, away=lag
        )

    def with_latest(
        self, blocks: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the running maximum of ``value_col``, including the current row and ignoring nulls."""
        preceding_blocks = self._across_blocks.rowsBetween(
            Window.unboundedPreceding, -1
        )
        summaries = blocks.groupBy(*self._keys, BLOCK_COLUMN).agg(
            F.max(value_col).alias("_greatest")
        )
        joined = self._with_carry(
            blocks, summaries, {"_earlier": F.max("_greatest").over(preceding_blocks)}
        )
        return joined.withColumn(
            output_col, greatest(F.max(value_col).over(self._in_block), "_earlier")
        ).drop("_earlier")
