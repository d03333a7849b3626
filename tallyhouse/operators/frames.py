"""Small DataFrame transformation helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, named_struct
from pyspark.sql.types import StructType

# A Parquet input in this size range benefits from all cores but may consist of a single row group.
REPARTITION_MIN_BYTES = 1 << 20
REPARTITION_MAX_BYTES = 128 << 20
REPARTITION_MAX_PARTITIONS = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).filter("false").select(*columns)


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that emits one row per record of named expressions."""
    structs = (
        named_struct(*(x for name, value in r.items() for x in (lit(name), value)))
        for r in records
    )
    return inline(array(*structs))


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, for expensive expressions used in downstream filters or joins.

    Predicate pushdown inlines a projection's expressions into the filter, which would parse every
    row again. Wrapping the columns in a single-row generator blocks the pushdown.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(columns)})))"
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the files and local relations that ``df`` reads, without running a job.

    An input of unknown size is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def repartition_if_small(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition a small input with few files across the available cores. Large inputs are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        REPARTITION_MIN_BYTES <= estimate_input_bytes(df) <= REPARTITION_MAX_BYTES
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(min(num_cores, REPARTITION_MAX_PARTITIONS), row_id)
    return df
