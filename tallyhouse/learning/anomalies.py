"""Rank accounts using unsupervised anomaly detection on their transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    unix_date,
)

from tallyhouse.operators.ordered import BlockedWindow
from tallyhouse.plans.schema import LEDGER_CHANNELS, TRANSACTION_TYPES
from tallyhouse.sources.scratch import stage

# Activity is scored over a rolling window of this many days.
ANOMALY_WINDOW_DAYS = 3

# Each feature is discretized into at most a few dozen bins, so the fitted model has a fixed size.
_CONTEXT = f"if(txn_type IN {TRANSACTION_TYPES}, txn_type, 'other') AS context"
_FEATURES = {
    "timing": "hour",
    "amount": "coalesce(floor(log2(1 + amount_usd)), -1)",
    "channel": f"if(channel IN {LEDGER_CHANNELS}, channel, 'other')",
}
_MISSING_VALUE_CONDITIONS = {
    "timing": "false",
    "amount": "amount = -1",
    "channel": "channel = 'other'",
}


def _excess_surprisal_by_bin(histogram: DataFrame, feature: str) -> DataFrame:
    """Return each bin's surprisal minus the feature's entropy, in nats, per transaction type.

    A missing amount or an unknown channel is a data quality issue rather than behaviour, so it scores zero.
    """
    context_window = Window.partitionBy("context")
    bin_counts = histogram.groupBy("context", feature).agg(expr("sum(n) AS n"))
    shares = bin_counts.withColumn("share", col("n") / F.sum("n").over(context_window))
    with_entropy = shares.withColumn(
        "entropy", expr("sum(-share * ln(share))").over(context_window)
    )
    return with_entropy.selectExpr(
        "context",
        feature,
        f"if({_MISSING_VALUE_CONDITIONS[feature]}, 0, -ln(share) - entropy) AS {feature}_surprise",
    )


def account_anomalies(transactions: DataFrame) -> DataFrame:
    """Score each account with transactions by its most anomalous rolling window, and rank the accounts from 1.

    Transactions flagged by the fraud rules are already known, so they are excluded from training and scoring.
    The rest are used to estimate the distribution of hour, amount and channel per transaction type. A window's
    score is the total excess surprisal of its transactions divided by the square root of their count, so a few
    anomalous days are not diluted by years of normal use, and volume alone does not raise the score. The three
    score components explain the window ending on ``peak_date``, and ``rule_flagged`` indicates whether the
    rules flagged any other transaction in it.
    """
    binned = stage(
        transactions.selectExpr(
            "account_id",
            "date",
            "fraud_flag",
            _CONTEXT,
            *(f"{bin_expr} AS {name}" for name, bin_expr in _FEATURES.items()),
        )
    )
    histogram = stage(
        binned.filter("fraud_flag = 0")
        .groupBy("context", *_FEATURES)
        .agg(expr("count(*) AS n"))
    )
    scored = binned
    for feature in _FEATURES:
        scored = scored.join(
            broadcast(_excess_surprisal_by_bin(histogram, feature)),
            ["context", feature],
            "left",
        )

    score_columns = [f"{feature}_surprise" for feature in _FEATURES]
    daily = scored.groupBy("account_id", "date").agg(
        expr("count(*) AS n"),
        expr("count_if(fraud_flag = 0) AS unflagged"),
        *(
            expr(f"sum(if(fraud_flag = 0, {column}, 0)) AS {column}")
            for column in score_columns
        ),
    )
    # There is one row per account and day, so each window partition is bounded by the number of days.
    rolling_window = (
        Window.partitionBy("account_id")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - ANOMALY_WINDOW_DAYS, 0)
    )
    unflagged_count = F.sum("unflagged").over(rolling_window)
    window_scores = daily.withColumns(
        {
            column: F.round(
                F.sum(column).over(rolling_window)
                / sqrt(greatest(unflagged_count, lit(1))),
                6,
            )
            for column in score_columns
        }
        | {
            "peak_txns": unflagged_count,
            "rule_flagged": F.sum("n").over(rolling_window) > unflagged_count,
        }
    )
    score = F.round(expr(" + ".join(score_columns)), 6).alias("anomaly_score")
    peak = struct(
        score, expr("date AS peak_date"), "peak_txns", *score_columns, "rule_flagged"
    )
    peaks = window_scores.groupBy("account_id").agg(
        expr("sum(n) AS txn_count"), F.max(peak).alias("peak")
    )
    accounts = peaks.select("account_id", "txn_count", "peak.*")

    rank_window = BlockedWindow(["scope"], [desc("anomaly_score"), "account_id"])
    blocks = rank_window.split(accounts.withColumn("scope", lit("bank")))
    return rank_window.with_running_total(
        blocks, lit(1), "anomaly_rank", "accounts"
    ).select("anomaly_rank", *accounts.columns)
