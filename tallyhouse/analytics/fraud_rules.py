"""Fraud rule evaluation: alert concentration, rule overlap, backtesting and audit sampling."""

from dataclasses import replace
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when, xxhash64

from tallyhouse.config import DEFAULT_POLICY, FraudRules
from tallyhouse.functions.numbers import count_sum, percent, usd_sum
from tallyhouse.functions.text import trim_whitespace
from tallyhouse.operators.dedup import keep_last, top_n_per_key
from tallyhouse.operators.frames import explode_records, union_all
from tallyhouse.operators.lookup import broadcast_if_small
from tallyhouse.operators.timeline import Burst, count_bursts
from tallyhouse.plans import fraud
from tallyhouse.sources.scratch import stage

SWEEP_USD = (1000, 2500, 5000, 10000)
SWEEP_BURSTS = tuple(
    Burst(min_rows, seconds)
    for min_rows, seconds in product((3, 5, 8), (60, 600, 3600))
)

SAMPLE_PER_STRATUM = 50

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000


def concentration(transactions: DataFrame) -> DataFrame:
    """Cube fraud metrics by country, channel and hour. A null dimension means the total across all its values.

    Rows are pre-aggregated at the finest grain, so the cube expands aggregates rather than individual transactions.
    """
    pre_aggregated = transactions.groupBy(
        expr("owner_country AS country"),
        "channel",
        "hour",
        expr("if(fraud_flag = 1, account_id, NULL) AS flagged_account"),
    ).agg(
        expr("count(*) AS txns"),
        expr("sum(fraud_flag) AS flagged"),
        expr("sum(if(fraud_flag = 1, amount_usd, NULL)) AS usd"),
    )
    cube = pre_aggregated.cube("country", "channel", "hour").agg(
        expr("sum(txns) AS txn_count"),
        expr("sum(flagged) AS flagged_count"),
        expr("count(DISTINCT flagged_account) AS flagged_accounts"),
        usd_sum("usd").alias("exposure_usd"),
        percent(F.sum("flagged"), F.sum("txns")).alias("fraud_rate_pct"),
    )
    return cube.filter("txn_count > 0")


def rule_overlap(transactions: DataFrame) -> DataFrame:
    """Aggregate the transactions flagged by both rules in each pair. A rule paired with itself gives its totals."""
    by_reason = (
        transactions.filter("fraud_flag = 1")
        .groupBy("fraud_reason")
        .agg(expr("count(*) AS txns"), expr("sum(amount_usd) AS usd"))
    )

    def build_overlap_aggs(rule_a: str, rule_b: str) -> dict[str, Column]:
        has_both = fraud.has_label(rule_a) & fraud.has_label(rule_b)
        is_exclusive = expr(
            f"size(array_except(split(fraud_reason, '[|]'), array('{rule_a}', '{rule_b}'))) = 0"
        )
        return {
            "rule_a": lit(rule_a),
            "rule_b": lit(rule_b),
            "txn_count": count_sum(when(has_both, col("txns"))),
            "exposure_usd": usd_sum(when(has_both, col("usd"))),
            "exclusive_count": count_sum(when(has_both & is_exclusive, col("txns"))),
        }

    return by_reason.agg(
        explode_records(
            build_overlap_aggs(*pair)
            for pair in combinations_with_replacement(fraud.FRAUD_LABELS, 2)
        )
    )


def with_review_outcomes(
    transactions: DataFrame, reviews: DataFrame, how: str
) -> DataFrame:
    """Add ``confirmed`` from each transaction's latest review with a non-null outcome. Undated reviews sort first."""
    resolved_reviews = reviews.filter("confirmed IS NOT NULL").withColumn(
        "txn_id", trim_whitespace("txn_id")
    )
    latest_outcomes = keep_last(
        resolved_reviews, ["txn_id"], ["reviewed_at", "row_no"]
    ).select("txn_id", "confirmed")
    return transactions.join(broadcast_if_small(latest_outcomes), "txn_id", how)


def rule_backtest(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall against review outcomes; 'any' combines all four."""
    outcomes = (
        with_review_outcomes(transactions, reviews, "inner")
        .groupBy("fraud_reason", "confirmed")
        .agg(expr("count(*) AS txns"))
    )
    rules = {label: fraud.has_label(label) for label in fraud.FRAUD_LABELS} | {
        "any": expr("fraud_reason != ''")
    }
    confirmed = col("confirmed")
    txn_count = col("txns")

    def build_confusion_matrix(rule: str, flagged: Column) -> dict[str, Column]:
        conditions = {
            "true_pos": flagged & confirmed,
            "false_pos": flagged & ~confirmed,
            "false_neg": ~flagged & confirmed,
            "true_neg": ~flagged & ~confirmed,
        }
        return {"rule": lit(rule)} | {
            name: count_sum(when(cond, txn_count)) for name, cond in conditions.items()
        }

    return outcomes.agg(
        explode_records(build_confusion_matrix(*rule) for rule in rules.items())
    ).selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS precision_rate",
        "try_divide(true_pos, true_pos + false_neg) AS recall_rate",
    )


def _setting_struct(rule: str, threshold: int, window_sec: int = 0) -> Column:
    return expr(
        f"struct('{rule}' AS rule, {threshold} AS threshold, {window_sec} AS window_sec)"
    )


def _explode_alerts(df: DataFrame, settings: list[tuple[Column, Column]]) -> DataFrame:
    """Explode each input row into one row per setting whose condition it meets."""
    matched = explode(
        array(*(when(condition, setting) for setting, condition in settings))
    ).alias("setting")
    return df.select(matched, "account_id", "n", "amount_usd").filter(
        "setting IS NOT NULL"
    )


def threshold_sweep(
    ledger: DataFrame, rules: FraudRules = DEFAULT_POLICY.fraud
) -> DataFrame:
    """Simulate unusual-hour, round-amount and velocity alerts on the USD-converted ledger at various thresholds.

    All velocity settings are evaluated in one pass over the ledger's timeline.
    """
    postings = stage(ledger.select("account_id", "t", "hour", "amount_usd"))
    amount_settings = [
        (
            _setting_struct(fraud.UNUSUAL_HOUR_LABEL, usd),
            fraud.is_large_night_amount(replace(rules, night_usd=usd)),
        )
        for usd in SWEEP_USD
    ]
    amount_settings += [
        (
            _setting_struct(fraud.ROUND_AMOUNT_LABEL, usd),
            fraud.is_large_round_amount(replace(rules, round_usd=usd)),
        )
        for usd in SWEEP_USD
    ]
    large_postings = postings.filter(f"amount_usd >= {min(SWEEP_USD)}").selectExpr(
        "*", "1L AS n"
    )

    bursts = {
        f"bursts_{burst.rows}_in_{burst.seconds}": burst for burst in SWEEP_BURSTS
    }
    velocity_settings = [
        (_setting_struct(fraud.VELOCITY_LABEL, *burst), expr(f"{name} > 0"))
        for name, burst in bursts.items()
    ]
    totals_by_time = postings.groupBy("account_id", "t").agg(
        expr("count(*) AS n"), expr("sum(amount_usd) AS amount_usd")
    )

    all_settings = explode(
        array(*(setting for setting, _ in amount_settings + velocity_settings))
    ).alias("setting")
    alerts = union_all(
        [
            _explode_alerts(large_postings, amount_settings),
            _explode_alerts(
                count_bursts(totals_by_time, ["account_id"], bursts), velocity_settings
            ),
            ledger.sparkSession.range(1).select(all_settings),
        ]
    )
    return alerts.groupBy(
        "setting.rule", "setting.threshold", "setting.window_sec"
    ).agg(
        count_sum("n").alias("flagged_rows"),
        expr("count(DISTINCT account_id) AS flagged_accounts"),
        usd_sum("amount_usd").alias("exposure_usd"),
    )


def amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute the approximate median, 95th and 99th percentiles of USD amounts per country and channel."""
    stats = (
        transactions.filter("amount_usd IS NOT NULL")
        .groupBy(expr("owner_country AS country"), "channel")
        .agg(
            expr("count(*) AS txn_count"),
            expr(
                f"percentile_approx(amount_usd, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY}) AS quantiles"
            ),
            expr("max(amount_usd) AS max_usd"),
        )
    )
    return stats.selectExpr(
        "country",
        "channel",
        "txn_count",
        "quantiles[0] AS p50_usd",
        "quantiles[1] AS p95_usd",
        "quantiles[2] AS p99_usd",
        "max_usd",
    )


def audit_sample(
    transactions: DataFrame, sample_size: int = SAMPLE_PER_STRATUM, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of up to ``sample_size`` transactions per country and label combination.

    Rows with the lowest ID hashes are selected, so the sample is independent of row order and partitioning.
    ``sample_weight`` is the number of transactions that each sampled row represents.
    """
    strata_cols = ["country", "fraud_reason"]
    population = stage(
        transactions.selectExpr(
            "txn_id", "owner_country AS country", "fraud_reason", "amount_usd"
        )
    )
    sample = top_n_per_key(
        population, strata_cols, [xxhash64(lit(seed), "txn_id"), "txn_id"], sample_size
    )
    stratum_sizes = population.groupBy(strata_cols).agg(
        expr("count(*) AS stratum_size")
    )
    return sample.join(stratum_sizes, strata_cols).selectExpr(
        *population.columns,
        "stratum_size",
        f"stratum_size / least(stratum_size, {sample_size}) AS sample_weight",
    )
