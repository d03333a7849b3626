"""Run NumPy code on bounded batches of a DataFrame and clean up temporary files between steps."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.kernels.arrays import run_bounds
from tallyhouse.session import overridden
from tallyhouse.sources.scratch import scratch_scope, stage_result

Columns = Sequence[np.ndarray | pa.Array | list]

# Text is processed in slices of about this size to bound task memory. A single text is never split.
SLICE_BYTES = 1 << 20

_WORKSPACE_SETTINGS = {
    # Shuffle files are not reread once a step is in shared storage, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * SLICE_BYTES),
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action in the block, and delete its staged tables on exit."""
    with overridden(spark, _WORKSPACE_SETTINGS), scratch_scope(spark):
        yield


def step(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function to eagerly materialize its result in shared storage and delete intermediates.

    Losing an executor then recomputes only part of one step, and only one step's shuffle files are on disk at a time.
    """

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        ).sparkSession
        with overridden(spark, _WORKSPACE_SETTINGS):
            return stage_result(spark, lambda: build(*args, **kwargs))

    return wrapper


def slice_batch(
    batch: pa.RecordBatch, by: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices with about ``size`` bytes in column ``by``."""
    lengths = pc.binary_length(batch[by]).fill_null(0).to_numpy()
    for start, end in pairwise(run_bounds((np.cumsum(lengths) - lengths) // size)):
        yield batch.slice(start, end - start)


def batch_by_weight(
    items: Iterable, weight_fn: Callable[..., int], limit: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each as soon as its total weight reaches ``limit``."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        if (total_weight := total_weight + weight_fn(item)) >= limit:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns. Empty input batches are skipped."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_array(column, data_type: pa.DataType) -> pa.Array:
        if isinstance(column, pa.Array):
            return column.cast(data_type)
        is_hash = isinstance(column, np.ndarray) and column.dtype == np.uint64
        return pa.array(column.view(np.int64) if is_hash else column, data_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batch for batch in batches if len(batch)):
            arrays = [
                to_arrow_array(column, data_type)
                for column, data_type in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    keep: Sequence[str] = (),
    by: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice to the columns of ``schema``. For one-to-one row transforms, ``keep`` lists passthrough columns."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_batch(batch, by, size):
                yield *(chunk[name] for name in keep), *transform(chunk)

    return map_partitions(
        df,
        process_partition,
        StructType([*(df.schema[name] for name in keep), *StructType.fromDDL(schema)]),
    )


def map_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to batches of whole groups, sorted by ``key`` and ``order_by``. Group size must be bounded."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_batches = []
        for batch in batches:
            if last_group_start := run_bounds(batch[key].to_numpy())[-2]:
                yield transform(
                    pa.concat_batches(
                        [*pending_batches, batch.slice(0, last_group_start)]
                    )
                )
                pending_batches = []
            pending_batches.append(batch.slice(last_group_start))
        if pending_batches:
            yield transform(pa.concat_batches(pending_batches))

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key, *order_by),
        process_partition,
        schema,
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the query planner."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )
