"""Publish the standard reports and run ad hoc SQL against a stored warehouse."""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import union_all
from tallyhouse.plans.star import StoredStarSchema
from tallyhouse.reports.kpi import standard_reports
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.store import TableStore


def publish_reports(
    warehouse: TableStore, report_store: TableStore, legacy: bool = False
) -> DataFrame:
    """Run the standard reports on one warehouse snapshot and atomically replace the published set.

    Returns one row per report with its row count and the total of its first USD column, as written.
    """
    star = StoredStarSchema(warehouse.snapshot())
    definitions = standard_reports(legacy)
    with report_store.transaction(start_empty=True) as transaction:

        def publish(name: str) -> DataFrame:
            return _summarize_report(
                name, transaction.replace(name, definitions[name](star))
            )

        summaries = run_in_parallel(
            warehouse.spark, [partial(publish, name) for name in definitions]
        )
    return union_all(summaries)


def _summarize_report(name: str, report: DataFrame) -> DataFrame:
    total_usd = next(
        (f"sum({column})" for column in report.columns if column.endswith("_usd")),
        "NULL",
    )
    return report.selectExpr(
        f"'{name}' AS report",
        "count(*) AS row_count",
        f"CAST({total_usd} AS BIGINT) AS total_usd",
    )


def run_sql(warehouse: TableStore, statement: str) -> DataFrame:
    """Run a Spark SQL statement with every warehouse table registered as a view of the same name."""
    warehouse.snapshot().register_views()
    return warehouse.spark.sql(statement)
