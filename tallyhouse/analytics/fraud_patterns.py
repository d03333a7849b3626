"""Detect suspicious ledger patterns that the four fraud rules do not capture on their own."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lower, unix_date, zeroifnull

from tallyhouse.config import DEFAULT_POLICY, FraudRules
from tallyhouse.functions.numbers import USD_TOTAL
from tallyhouse.functions.temporal import DAY, WEEK, from_seconds, to_seconds
from tallyhouse.functions.text import trim_whitespace
from tallyhouse.operators.frames import compute_once
from tallyhouse.operators.lookup import HotKeySalter, lookup, materialize_for_size_check
from tallyhouse.operators.timeline import Timeline, time_bucket, with_session_start
from tallyhouse.sources.scratch import stage

# Amounts in cents are split into two digits in this base so that sums of their products do not overflow a decimal.
_BASE = 10**9


def velocity_episodes(
    burst_rows: DataFrame, rules: FraudRules = DEFAULT_POLICY.fraud
) -> DataFrame:
    """Sessionize the ledger rows that belong to bursts into episodes per account.

    A gap longer than the burst window ends an episode. ``peak_rows`` is its highest row count in any one window.
    """
    max_gap = rules.burst_seconds
    bucket_col = time_bucket("t", max_gap).alias("cell")
    bucketed = stage(
        burst_rows.select(
            "row_no", "txn_id", "account_id", "ts", "t", "amount_usd", bucket_col
        )
    )
    timeline = Timeline(["account_id"], 0, max_gap)
    counts = timeline.split(
        bucketed.groupBy("account_id", "cell", "t").agg(expr("count(*) AS n"))
    )
    buckets = (
        timeline.rejoin(counts.withColumn("ahead", timeline.total("n", 0, max_gap)))
        .groupBy("account_id", "cell")
        .agg(
            expr("min(t) AS first_t"),
            expr("max(t) AS last_t"),
            expr("max(ahead) AS peak"),
        )
    )
    sessionized = lookup(
        bucketed,
        with_session_start(buckets, ["account_id"], max_gap),
        ["account_id", "cell"],
        "inner",
    )
    episodes = sessionized.groupBy("account_id", "session_start").agg(
        expr("min(ts) AS started_at"),
        expr("max(ts) AS ended_at"),
        expr("count(*) AS row_count"),
        expr("count(DISTINCT txn_id) AS txn_count"),
        expr("sum(amount_usd) AS total_usd"),
        expr("max(peak) AS peak_rows"),
    )
    return episodes.drop("session_start")


def structuring(
    transactions: DataFrame,
    low_usd: int = 4000,
    high_usd: int = 5000,
    min_txns: int = 3,
) -> DataFrame:
    """Detect structuring: repeated transactions just below the reporting threshold.

    Return each such transaction whose account has at least ``min_txns`` of them in the trailing 24 hours.
    """
    near_threshold = transactions.filter(
        f"amount_usd >= {low_usd} AND amount_usd < {high_usd}"
    )
    candidates = stage(
        near_threshold.select("txn_id", "account_id", "ts", "t", "amount_usd")
    )
    totals_by_time = candidates.groupBy("account_id", "t").agg(
        expr("count(*) AS n"), expr("sum(amount_usd) AS usd")
    )
    timeline = Timeline(["account_id"], DAY, 0)
    window_aggs = {
        "pieces": timeline.total("n", -DAY, 0),
        "total_usd": timeline.total("usd", -DAY, 0).cast(USD_TOTAL),
        "opener": timeline.earliest("n", -DAY, 0),
    }
    alerts = timeline.answer(candidates, "txn_id", totals_by_time, window_aggs).filter(
        f"pieces >= {min_txns}"
    )
    return alerts.select(
        "txn_id",
        "account_id",
        "ts",
        "pieces",
        "total_usd",
        from_seconds("opener.t").alias("first_ts"),
    )


def _daily_rolling_stats(
    usd_txns: DataFrame, lookback_days: int, min_history: int
) -> DataFrame:
    """Return each account's daily maximum amount, with the count, mean and stddev of the prior ``lookback_days``.

    The window runs over one row per day, so partition size is bounded by the date range. All sums use exact
    integer arithmetic regardless of magnitude, so identical amounts have a standard deviation of exactly 0.
    """
    terms = {
        "h": "high",
        "l": "low",
        "hh": "high * high",
        "hl": "high * low",
        "ll": "low * low",
    }
    digits = usd_txns.withColumn("cents", expr("bigint(amount_usd * 100)")).selectExpr(
        "*", f"cents DIV {_BASE} AS high", f"cents % {_BASE} AS low"
    )
    daily = digits.groupBy("account_id", "date").agg(
        expr("max(amount_usd) AS largest"),
        expr("count(*) AS n"),
        *(
            expr(f"sum(CAST({term} AS DECIMAL(18,0))) AS {name}")
            for name, term in terms.items()
        ),
    )

    def running_sum(name: str, end_offset: int) -> Column:
        window = Window.partitionBy("account_id").orderBy("day")
        return zeroifnull(
            F.sum(name).over(window.rangeBetween(Window.unboundedPreceding, end_offset))
        )

    rolling_sums = {
        name: running_sum(name, -1) - running_sum(name, -lookback_days - 1)
        for name in ("n", *terms)
    }
    stats = (
        daily.withColumn("day", unix_date("date"))
        .withColumns(rolling_sums)
        .filter(f"n >= {min_history}")
    )
    # Compute n * sum(cents^2) - sum(cents)^2 as three digits. All are non-negative after carrying,
    # which avoids catastrophic cancellation.
    carry_sql = (
        f"CAST(({{0}} - pmod({{0}}, {_BASE})) / {_BASE} AS DECIMAL(38,0))".format
    )
    stats = (
        stats.withColumn("ones", expr("n * ll - l * l"))
        .withColumn("middle", expr(f"2 * (n * hl - h * l) + {carry_sql('ones')}"))
        .withColumn("top", expr(f"n * hh - h * h + {carry_sql('middle')}"))
    )
    variance_numerator = f"((double(top) * {_BASE} + pmod(middle, {_BASE})) * {_BASE} + pmod(ones, {_BASE}))"
    moments = {
        "mean_usd": expr(f"double((h * {_BASE} + l) / 100) / n"),
        "stddev_usd": expr(f"sqrt({variance_numerator} / n / (n - 1)) / 100"),
    }
    return compute_once(stats, moments).selectExpr(
        "account_id", "date", "largest", "n AS history_count", *moments
    )


def amount_outliers(
    transactions: DataFrame,
    lookback_days: int = 365,
    min_history: int = 10,
    min_z: float = 4.0,
) -> DataFrame:
    """Return transactions with a z-score above ``min_z`` relative to the account's prior ``lookback_days``.

    Only days whose maximum amount exceeds the threshold are joined back to their transactions.
    """

    def z_score(amount_col: str) -> Column:
        return expr(f"try_divide({amount_col} - mean_usd, stddev_usd)")

    usd_txns = stage(
        transactions.filter("amount_usd IS NOT NULL").select(
            "txn_id", "account_id", "date", "amount_usd"
        )
    )
    outlier_days = materialize_for_size_check(
        _daily_rolling_stats(usd_txns, lookback_days, min_history).filter(
            z_score("largest") > min_z
        )
    )
    candidates = lookup(
        usd_txns, outlier_days, ["account_id", "date"], "inner", ["txn_id"]
    )
    outliers = candidates.withColumn("z_score", z_score("amount_usd")).filter(
        f"z_score > {min_z}"
    )
    return outliers.select(
        "txn_id",
        "account_id",
        "amount_usd",
        "history_count",
        "mean_usd",
        "stddev_usd",
        "z_score",
    )


def match_fraud_reports(tickets: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate the customer's total and flagged transactions over the week before each fraud report."""
    reports = tickets.filter(
        "category = 'fraud_report' AND created_at IS NOT NULL"
    ).select("ticket_id", "customer_id", to_seconds("created_at").alias("t"))
    totals_by_time = transactions.groupBy("customer_id", "t").agg(
        expr("count(*) AS txns"),
        expr("sum(fraud_flag) AS flagged"),
        expr("sum(if(fraud_flag = 1, amount_usd, NULL)) AS usd"),
        expr("min(if(fraud_flag = 1, txn_id, NULL)) AS flagged_txn_id"),
    )
    timeline = Timeline(["customer_id"], WEEK, 0)
    window_aggs = {
        "txn_count": timeline.total("txns", -WEEK, 0),
        "flagged_count": timeline.total("flagged", -WEEK, 0),
        "flagged_usd": timeline.total("usd", -WEEK, 0).cast(USD_TOTAL),
        "last_flagged_txn_id": timeline.latest("flagged_txn_id", -WEEK, 0)["value"],
    }
    return timeline.answer(reports, "ticket_id", totals_by_time, window_aggs).select(
        "ticket_id", "customer_id", *window_aggs
    )


def busiest_accounts(raw_ledger: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find heavy hitters: accounts with at least ``1 / share_denominator`` of a channel's raw rows.

    Counts are exact. Map-side aggregation keeps a hot account from increasing the shuffle size.
    """
    normalized = raw_ledger.select(
        lower(trim_whitespace("channel")).alias("channel"),
        trim_whitespace("acc_num").alias("account_id"),
    )
    channel_totals = stage(
        normalized.groupBy("channel").agg(expr("count(*) AS channel_rows"))
    )
    counts = normalized.groupBy("channel", "account_id").agg(
        expr("count(*) AS approx_rows")
    )
    joined = lookup(
        counts,
        channel_totals,
        ["channel"],
        "inner",
        ["account_id"],
        HotKeySalter(normalized, ["channel"]),
    )
    return joined.filter(f"approx_rows * {share_denominator} >= channel_rows").select(
        "channel", "account_id", "channel_rows", "approx_rows"
    )
