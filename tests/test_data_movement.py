"""Tests that jobs shuffle and write only the rows they need. All people and postings are synthetic."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.jobs import fx_corrections, ledger_updates
from tallyhouse.jobs.load import Scope, load
from tallyhouse.operators import dedup
from tallyhouse.operators.graph import personalised_pagerank
from tallyhouse.operators.similarity import find_similar_texts
from tallyhouse.operators.timeline import filter_near_recent_rows
from tallyhouse.plans import quality, schema
from tallyhouse.queries import plan_load
from tallyhouse.queries.warehouse import legacy_load_differences
from tallyhouse.session import overridden
from tallyhouse.sources import layouts
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import TableStore
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    edit_distance,
    collect_sorted_tuples,
    write_extracts,
)
from tests.test_plans import get_executed_plan_nodes

NUM_POSTINGS = 4000


@contextmanager
def shuffles(spark) -> Iterator[Counter]:
    """Force the large-data code paths and count shuffled rows per column for writes inside the ``with`` block."""
    shuffle_counts = Counter()
    exchanges = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        exchanges.extend(
            [
                node
                for node in get_executed_plan_nodes(writer._df)
                if node.nodeName() == "Exchange"
            ]
        )
        original_write(writer, path)

    with overridden(spark, LARGE_DATA_CONF), patch.object(
        DataFrameWriter, "parquet", capture_and_write
    ):
        yield shuffle_counts
    for node in exchanges:
        shuffle_counts.update(
            dict.fromkeys(
                node.schema().fieldNames(),
                node.metrics().apply("shuffleRecordsWritten").value(),
            )
        )


@pytest.mark.parametrize("both_ways", [True, False])
def test_signatures_are_generated_only_for_large_blocks(spark, both_ways):
    names = [(n // 3, f"anastasia quintero {n * 37}") for n in range(300)] + [
        (-1, f"{n:x}") for n in range(1001)
    ]
    left_names = names if both_ways else names[::10]
    right = stage(spark.createDataFrame(names, "block int, text string"))
    left = (
        right if both_ways else stage(spark.createDataFrame(left_names, right.schema))
    )
    sampled_names = left_names[:: len(left_names) // 40]
    with shuffles(spark) as shuffle_counts:
        pairs = find_similar_texts(left, right, ["block"])
        matches = stage(
            pairs.filter(pairs.left_text.isin([text for _, text in sampled_names]))
        )
    assert collect_sorted_tuples(matches, *matches.columns) == sorted(
        (block, a, b, distance)
        for (block, a), (other_block, b) in product(sampled_names, names)
        if block == other_block and (distance := edit_distance(a, b)) <= 2
    )
    assert 0 < shuffle_counts["signature"] < 10 * len(names)


def posting(number: int, **changes: str) -> dict:
    txn_time = f"2021-{1 + number // 400:02}-{1 + number % 400 // 16:02}T{number % 16:02}:00:00"
    return {
        "txn_id": f"T{number}",
        "acc_num": f"A{number % 50}",
        "txn_time": txn_time,
        "amount": "9000",
    } | changes


@pytest.fixture(scope="module")
def quiet_bank(tmp_path_factory) -> str:
    """Write extracts with one burst and a few duplicate, orphaned and unparseable rows in an otherwise clean ledger."""
    burst = [posting(0, txn_id=f"B{number}") for number in range(5)]
    bad_rows = [
        posting(1, amount="7"),
        posting(2, acc_num="unknown"),
        posting(3, amount="unreadable"),
    ]
    quote = {"provider": "Provider_A", "ars_usd": "2", "uyu_usd": "3"}
    return write_extracts(
        tmp_path_factory.mktemp("quiet"),
        core_customers=[{"cust_id": "C1", "pais": "AR"}],
        core_accounts=[
            {"acc_num": f"A{number}", "cust_id": "C1", "moneda": "ARS"}
            for number in range(50)
        ],
        ledger_entries=[*map(posting, range(NUM_POSTINGS)), *burst, *bad_rows],
        fx_quotes=[quote | {"quote_date": f"2021-01-0{day}"} for day in (3, 4, 5)],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("words", [1, 64, 1 << 19])
def test_dedup_handles_saturated_prefilter_and_null_keys(spark, words):
    df = stage(
        spark.range(3000).selectExpr("id AS row_no", "nullif(id % 2000, 7) AS key")
    )
    with patch("tallyhouse.operators.sieve.WORDS", words):
        assert_same_rows(
            dedup.keep_last_stored(df, ["key"]), df.filter("row_no >= 1000")
        )


def test_fetching_rejected_and_superseded_rows_avoids_full_shuffle(spark, quiet_bank):
    with shuffles(spark) as shuffle_counts:
        plan = plan_load(spark, quiet_bank)
        rejected_df = stage(quality.quarantine(plan, layouts.LEDGER))
        superseded_df = stage(plan.ledger_screening.losers)
    assert collect_sorted_tuples(rejected_df, "record_key", "reason") == [
        ("T2", "orphan"),
        ("T3", "bad_amount"),
    ]
    assert collect_sorted_tuples(superseded_df, "txn_id", "row_no") == [
        ("T1", 2),
        ("T2", 3),
    ]
    assert shuffle_counts["description"] < NUM_POSTINGS / 10


def test_signatures_are_generated_in_parallel_without_aggregation(spark):
    names = spark.range(400).selectExpr("concat('anna ', id % 200) AS text").distinct()
    with patch("tallyhouse.operators.similarity.stage", wraps=stage) as stage_spy:
        find_similar_texts(names, names)
    [signatures] = stage_spy.call_args.args
    assert (
        len(stage(signatures).inputFiles()) >= 8
        and signatures.count() == signatures.distinct().count()
    )
    aggregates = (
        node
        for node in get_executed_plan_nodes(signatures)
        if "Aggregate" in node.nodeName()
    )
    assert not any(
        "signature" in list(node.schema().fieldNames()) for node in aggregates
    )


def test_filter_near_recent_rows_avoids_shuffling_full_history(spark):
    history = stage(
        spark.range(20_000).selectExpr(
            "id AS row_no", "id % 100 AS account_id", "id * 60 AS t"
        )
    )
    recent = stage(
        history.filter("account_id = 7").selectExpr("account_id", "t + 600 AS t")
    )
    with shuffles(spark) as shuffle_counts:
        result = stage(
            filter_near_recent_rows(history, recent, ["account_id"], 600, ["row_no"])
        )
    assert collect_sorted_tuples(result, "row_no", "precedes_recent") == [
        (row_no, True) for row_no in range(7, 20_000, 100)
    ]
    assert shuffle_counts["row_no"] < 1000


def test_fx_correction_recomputes_only_affected_days(spark, quiet_bank):
    extracts = Extracts(spark, quiet_bank)
    store = TableStore(spark)
    tables = [
        schema.FACT_TRANSACTIONS,
        schema.DIM_ACCOUNT,
        schema.FACT_LOANS,
        schema.DIM_FX_RATES,
    ]
    load(extracts, store, Scope(tables, [layouts.LEDGER], [schema.QUALITY_COUNTS]))
    correction = (
        extracts[layouts.FX_QUOTES].filter("row_no = 1").replace("2", "1", "ars_usd")
    )
    with shuffles(spark) as shuffle_counts:
        fx_corrections.apply_fx_corrections(store, correction)
    # The quote covers three days, where nine rows are now flagged as large night transactions. The burst adds six.
    assert collect_sorted_tuples(
        store.snapshot()[schema.QUALITY_COUNTS].filter("metric = 'fraud_flags'"),
        "value",
    ) == [(15,)]
    assert shuffle_counts["amount"] < NUM_POSTINGS / 10


def test_pagerank_scores_isolated_nodes_only_once(spark):
    edge_rows = [(0, 1, 3), (0, 9, 1), (1, 2, 1), (2, 0, 1), (2, 8, 4)]
    expected = [1 / 500] * 500
    for _ in range(5):
        previous = expected
        expected = [(1 - 0.85 * sum(expected[:3])) / 500] * 500
        for source, target, weight in edge_rows:
            expected[target] += (
                0.85
                * previous[source]
                * weight
                / sum(w for s, _, w in edge_rows if s == source)
            )
    nodes = spark.range(500).selectExpr("id AS node", "1 / 500 AS base")
    edges = spark.createDataFrame(edge_rows, "source long, target long, weight long")
    with overridden(spark, LARGE_DATA_CONF), patch(
        "tallyhouse.operators.graph.stage", wraps=stage
    ) as stage_spy:
        scores = personalised_pagerank(nodes, edges, 0.85, 5)
    assert [
        score for _, score in collect_sorted_tuples(scores, "node", "score")
    ] == pytest.approx(expected, rel=1e-12)
    assert (
        sum(call.args[0].count() > len(edge_rows) for call in stage_spy.call_args_list)
        == 2
    )


def test_policy_comparison_uses_single_pass_over_ledger(spark, quiet_bank):
    with shuffles(spark) as shuffle_counts:
        differences = stage(legacy_load_differences(spark, quiet_bank))
    assert collect_sorted_tuples(differences, *differences.columns) == [
        ("fact_transactions", "fraud_reason", 6, NUM_POSTINGS + 4)
    ]
    assert shuffle_counts["source_flagged"] < 1.1 * NUM_POSTINGS


def test_delivery_merge_and_read_avoid_shuffling_stored_table(spark, quiet_bank):
    store = TableStore(spark)
    load(
        Extracts(spark, quiet_bank),
        store,
        Scope([schema.FACT_TRANSACTIONS, schema.DIM_ACCOUNT, schema.DIM_FX_RATES]),
    )
    csv_lines = (
        ",".join(layouts.LEDGER.headers),
        "T9,A9,2021-06-01T12:00:00,fee,8,ARS,atm,,completed",
    )
    records = [
        (row_no, "late.csv", line) for row_no, line in enumerate(csv_lines, start=1)
    ]
    delivery = stage(spark.createDataFrame(records, layouts.LEDGER_DELIVERIES.schema))
    with shuffles(spark) as shuffle_counts:
        changes = stage(ledger_updates.merge_deliveries(store, delivery))
        transactions = stage(store.snapshot()[schema.FACT_TRANSACTIONS.name])
    assert collect_sorted_tuples(changes, "txn_id", "change_type", "amount") == [
        ("T9", "updated", 8)
    ]
    assert transactions.count() == NUM_POSTINGS + 4 and collect_sorted_tuples(
        transactions.filter("txn_id = 'T9'"), "amount"
    ) == [(8,)]
    assert shuffle_counts["record_key"] + shuffle_counts["txn_id"] < NUM_POSTINGS / 10
