"""The four fraud detection rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat_ws,
    contains,
    count,
    expr,
    lit,
    when,
)

from tallyhouse.config import DEFAULT_POLICY, FraudRules, Policy
from tallyhouse.functions.temporal import HOUR
from tallyhouse.operators.lookup import HotKeySalter, fits_broadcast, sparse_lookup
from tallyhouse.operators.timeline import Burst, Timeline, count_bursts
from tallyhouse.sources.scratch import stage

SOURCE_FLAG_LABEL = "flagged_by_source"
UNUSUAL_HOUR_LABEL = "unusual_hour_large_amount"
ROUND_AMOUNT_LABEL = "round_large_amount"
VELOCITY_LABEL = "velocity"

# The order in which labels appear in ``fraud_reason``.
FRAUD_LABELS = (
    SOURCE_FLAG_LABEL,
    UNUSUAL_HOUR_LABEL,
    ROUND_AMOUNT_LABEL,
    VELOCITY_LABEL,
)

_BURST_JOIN_KEYS = ["account_id", "t"]


def is_flagged_by_source() -> Column:
    """Check whether the source ledger flagged the row in its status or description."""
    return expr("lower(status) = 'flagged' OR contains(description, '[SUSPICIOUS]')")


def is_large_night_amount(rules: FraudRules) -> Column:
    first_hour, last_hour = rules.night_hours
    return expr(
        f"hour >= {first_hour} AND hour <= {last_hour} AND amount_usd > {rules.night_usd}"
    )


def is_large_round_amount(rules: FraudRules) -> Column:
    return expr(
        f"amount_usd >= {rules.round_usd} AND amount_usd % {rules.round_usd} = 0"
    )


def has_label(label: str) -> Column:
    """Check whether a transaction's ``fraud_reason`` includes the label."""
    return contains("fraud_reason", lit(label))


def find_bursts(ledger: DataFrame, rules: FraudRules) -> DataFrame:
    """Return each account and second within a burst, with its row count ``n`` and burst count ``bursts``.

    Only one count per account and second is shuffled. Bursts are rare, so they are staged for accurate size estimates.
    """
    ticks = ledger.groupBy(_BURST_JOIN_KEYS).agg(count("*").alias("n"))
    burst_counts = count_bursts(
        ticks, ["account_id"], {"bursts": Burst(rules.burst_rows, rules.burst_seconds)}
    )
    return stage(burst_counts.filter("bursts > 0"))


def find_stored_bursts(ledger: DataFrame, rules: FraudRules) -> DataFrame:
    """Run :func:`find_bursts` on a ledger that is cheap to rescan, first pruning low-activity periods if it is large."""
    if not fits_broadcast(ledger):
        ledger = Timeline(
            ["account_id"], rules.burst_seconds, rules.burst_seconds
        ).crowded(ledger, rules.burst_rows)
    return find_bursts(ledger, rules)


def with_bursts(df: DataFrame, bursts: DataFrame, how: str = "left") -> DataFrame:
    """Add ``bursts`` to any subset of the rows passed to :func:`find_bursts`. It is null outside a burst.

    Only rows near a burst are shuffled, which may require scanning ``df`` twice.
    """
    hot_keys = HotKeySalter(bursts, _BURST_JOIN_KEYS, counts="n")
    return sparse_lookup(
        df,
        bursts.drop("n"),
        _BURST_JOIN_KEYS,
        how,
        hot_keys,
        ["account_id", f"t DIV {HOUR}"],
    )


def with_fraud_labels(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``fraud_reason`` (the matching labels, pipe-delimited) and ``fraud_flag``.

    ``df`` must have ``source_flagged``, ``hour``, ``amount_usd`` and ``bursts``.
    """
    velocity = (
        array_repeat(lit(VELOCITY_LABEL), col("bursts").cast("int"))
        if policy.legacy
        else VELOCITY_LABEL
    )
    reason = concat_ws(
        "|",
        when(col("source_flagged"), SOURCE_FLAG_LABEL),
        when(is_large_night_amount(policy.fraud), UNUSUAL_HOUR_LABEL),
        when(is_large_round_amount(policy.fraud), ROUND_AMOUNT_LABEL),
        when(expr("bursts > 0"), velocity),
    )
    return df.withColumn("fraud_reason", reason).withColumn(
        "fraud_flag", expr("if(fraud_reason = '', 0, 1)")
    )
