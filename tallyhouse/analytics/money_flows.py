"""Trace funds through the graph of transfers between the bank's accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.temporal import from_seconds
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.graph import earliest_arrivals, personalised_pagerank
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import stage

# Parse the payee from the transfer description, since the ledger has no row for the receiving side.
_PAYEE = r"if(txn_type = 'transfer', regexp_extract(description, 'TO (ACC[0-9]+)', 1), '') AS target"


def _filter_internal_transfers(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep rows whose ``target`` is a known account other than their ``source``."""
    transfers = df.filter("target != '' AND target != source")
    return lookup(
        transfers, accounts.selectExpr("account_id AS target"), ["target"], "left_semi"
    )


def trace_flagged_funds(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account reachable by flagged funds, with the earliest arrival time and tainted transfer counts.

    A transfer is tainted if it is flagged, or if its payer received a tainted transfer at or before that time.
    """
    parsed_txns = transactions.selectExpr(
        "row_no", "account_id AS source", _PAYEE, "t", "fraud_flag"
    )
    edges = stage(
        _filter_internal_transfers(stage(parsed_txns.filter("target != ''")), accounts)
    )
    arrivals = earliest_arrivals(
        edges,
        edges.filter("fraud_flag = 1").selectExpr("target AS node", "t AS reached"),
    )
    tainted_payers = arrivals.withColumnRenamed("node", "source")
    tainted_transfers = lookup(edges, tainted_payers, ["source"]).filter(
        "fraud_flag = 1 OR t >= reached"
    )
    return tainted_transfers.groupBy(expr("target AS account_id")).agg(
        from_seconds("min(t)").alias("reached_at"),
        expr("count(*) AS tainted_moves"),
        expr("sum(fraud_flag) AS direct_moves"),
    )


def transfer_risk_rank(
    transactions: DataFrame, accounts: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Score accounts by their direct and indirect inflows from accounts with flagged transactions.

    Uses personalised PageRank over USD-weighted transfers, restarting at the flagged accounts, or at all
    accounts if none is flagged. Scores sum to 1.
    """
    parsed_txns = transactions.selectExpr(
        "row_no", "account_id AS source", _PAYEE, "amount_usd AS weight", "fraud_flag"
    )
    relevant_txns = stage(parsed_txns.filter("target != '' OR fraud_flag = 1"))
    flagged_accounts = relevant_txns.filter("fraud_flag = 1").selectExpr(
        "source AS account_id", "fraud_flag"
    )
    all_accounts = stage(
        union_all([accounts.select("account_id"), flagged_accounts])
        .groupBy("account_id")
        .agg(expr("count(fraud_flag) > 0 AS is_source"))
    )

    node_counts = all_accounts.selectExpr(
        "struct(count_if(is_source) AS sources, count(*) AS accounts)"
    ).scalar()
    nodes = all_accounts.withColumn("sizes", node_counts).selectExpr(
        "account_id AS node",
        "if(sizes.sources = 0, 1 / sizes.accounts, int(is_source) / sizes.sources) AS base",
    )
    scores = personalised_pagerank(
        nodes,
        _filter_internal_transfers(
            relevant_txns.filter("weight IS NOT NULL"), all_accounts
        ),
        damping,
        steps,
    )
    return all_accounts.join(
        scores.selectExpr("node AS account_id", "score AS risk_score"), "account_id"
    )
