"""Tests for the physical plan properties that large loads depend on."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.config import DEFAULT_POLICY
from tallyhouse.functions.temporal import DAY
from tallyhouse.jobs.increments import merge_partial_totals
from tallyhouse.operators.lookup import salted_join
from tallyhouse.operators.timeline import Timeline, filter_to_recent_periods
from tallyhouse.plans.fraud import find_bursts, with_bursts
from tallyhouse.queries import fraud, plan_load, reports
from tallyhouse.session import overridden
from tallyhouse.sources.scratch import stage
from tests.support import write_extracts


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_report_prunes_unused_raw_columns(spark, bank_dir, explain):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: (.*)",
            explain(reports.kpi_support_resolution(spark, bank_dir)),
        )
    )
    assert (
        "resolved_at" in read_schemas
        and "notes" not in read_schemas
        and "nombre" not in read_schemas
    )


def test_filters_are_pushed_down_to_stored_tables(spark, warehouse, explain):
    plan = explain(reports.kpi_fraud_by_reason(spark, warehouse.folder))
    assert re.search(r"PushedFilters: .*EqualTo\(fraud_flag,1\)", plan)


def test_rows_are_deduplicated_before_shuffle_and_parsed_once(spark, bank_dir, explain):
    plan = explain(
        plan_load(spark, bank_dir).postings.select("txn_id", "date", "amount")
    )
    assert re.search(r"\[txn_id#\d+\].*row_number\(\), 1, Partial", plan)
    assert len(re.findall(r"Contains\(txn_time#\d+, /\)", plan)) == 1


@pytest.mark.usefixtures("as_if_large")
def test_fraud_labelling_distributes_same_second_rows_across_partitions(
    spark, tmp_path
):
    posting = {
        "txn_id": "T1",
        "acc_num": "A1",
        "amount": "1",
        "txn_time": "2021-01-01T10:00",
    }
    labelled_df = fraud.fraud_labels(
        spark, write_extracts(tmp_path, ledger_entries=[posting] * 20_000)
    )
    partition_sizes = Counter(
        labelled_df.select(spark_partition_id(), "fraud_reason").collect()
    )
    assert {reason for _, reason in partition_sizes} == {"velocity"}
    assert (
        partition_sizes.total() == 20_000 and max(partition_sizes.values()) < 20_000 / 3
    )


def test_bursts_stay_valid_when_shuffle_partition_count_changes(spark, tmp_path):
    posting = {"acc_num": "A1", "amount": "1", "txn_time": "2021-01-01T10:00"}
    plan = plan_load(spark, write_extracts(tmp_path, ledger_entries=[posting] * 50))
    assert not plan.bursts.isEmpty()
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert plan.labelled_ledger.filter("fraud_flag = 1").count() == 50


def get_executed_plan_nodes(df: DataFrame) -> list:
    """Execute the DataFrame and return its physical plan nodes with their metrics populated."""

    def walk(node) -> list:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return walk(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        children = map(node.children().apply, range(node.children().size()))
        return [node, *(descendant for child in children for descendant in walk(child))]

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


def get_shuffle_row_counts(df: DataFrame, key: str = "") -> list[int]:
    """Return the number of rows written by each shuffle whose partitioning includes ``key``."""
    exchanges = (
        node for node in get_executed_plan_nodes(df) if node.nodeName() == "Exchange"
    )
    matching_exchanges = (
        node for node in exchanges if key in node.outputPartitioning().toString()
    )
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_exchanges
    ]


def test_time_window_inputs_are_preaggregated_per_second(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.plans.fraud.stage", lambda df: df)
    skewed_df = spark.range(50_000).selectExpr(
        "id AS row_no", "'A1' AS account_id", "2000 + id % 100 AS t"
    )
    assert get_shuffle_row_counts(
        find_bursts(skewed_df, DEFAULT_POLICY.fraud), "_slice"
    ) == [100]

    timeline = Timeline(["account_id"], 600, 0)
    counts_per_second = skewed_df.groupBy("account_id", "t").count()
    result = timeline.answer(
        skewed_df,
        "row_no",
        counts_per_second,
        {"recent": timeline.total("count", -600, 0)},
    )
    assert get_shuffle_row_counts(result.agg(F.sum("recent")), "_slice") == [200]


def test_joining_few_bursts_does_not_shuffle_large_ledger(spark):
    ledger = stage(
        spark.range(50_000).selectExpr(
            "id AS row_no", "'A1' AS account_id", "if(id < 9, 0, id * 999) AS t"
        )
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        labelled_df = with_bursts(ledger, find_bursts(ledger, DEFAULT_POLICY.fraud))
        assert not get_shuffle_row_counts(
            labelled_df.agg(F.sum("bursts")), "account_id"
        )


def test_batch_with_late_row_scans_and_shuffles_only_affected_data(spark):
    history = stage(spark.range(0, 400 * DAY, 600, 40).selectExpr("id AS t", "1L AS n"))
    batch = stage(history.filter(col("t").isin(5 * DAY, 395 * DAY)))
    [scan] = (
        node
        for node in get_executed_plan_nodes(
            filter_to_recent_periods(history, batch, 600, 600)
        )
        if "Scan" in node.nodeName()
    )
    assert scan.metrics().apply("numOutputRows").value() <= history.count() / 20

    merged_totals = merge_partial_totals(history, batch, ["t"], F.sum("n").alias("n"))
    assert sum(get_shuffle_row_counts(merged_totals)) == 4 and [
        row.n for row in merged_totals.collect()
    ] == [2, 2]


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_handles_skew_on_either_side(spark):
    large_df = stage(spark.range(9000).selectExpr("'hot' AS key", "id AS a"))
    small_df = stage(spark.range(1).selectExpr("'hot' AS key", "id AS b"))
    for joined_df in (
        salted_join(large_df, small_df, ["key"], ["a"], ["b"]),
        salted_join(small_df, large_df, ["key"], ["b"], ["a"]),
    ):
        partition_sizes = Counter(joined_df.select(spark_partition_id()).collect())
        assert (
            partition_sizes.total() == 9000 and max(partition_sizes.values()) < 9000 / 3
        )


def test_fx_series_with_outlier_dates_is_not_broadcast(spark, tmp_path, explain):
    quote = {"provider": "Provider_A", "ars_usd": "2", "uyu_usd": "3"}
    quotes = [quote | {"quote_date": f"{year}-01-01"} for year in (2021, 3021)]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        plan = explain(
            plan_load(spark, write_extracts(tmp_path, fx_quotes=quotes)).loans
        )
    assert "SortMergeJoin" in plan
