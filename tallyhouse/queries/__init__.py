"""Entry points for all jobs and analyses, each taking a SparkSession and a data directory.

The directory contains the raw extracts. Queries that need only the star schema also accept a
warehouse directory. Queries that write data also take an output directory; if it is omitted, they
write to temporary storage that lasts for the lifetime of the Spark application.
"""

from pyspark.sql import SparkSession

from tallyhouse.plans.load import LoadPlan
from tallyhouse.plans.star import StarSchema, StoredStarSchema
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.store import TableStore


def plan_load(spark: SparkSession, data_dir: str) -> LoadPlan:
    """Build a lazy load plan for the extracts in ``data_dir``."""
    return LoadPlan(Extracts(spark, data_dir))


def get_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the star schema if ``data_dir`` is a warehouse; otherwise derive it from the raw extracts."""
    store = TableStore(spark, data_dir)
    return (
        StoredStarSchema(store.snapshot())
        if store.version()
        else plan_load(spark, data_dir)
    )
