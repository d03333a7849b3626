"""Assurance checks on loaded data: FX rate provenance and differences introduced by the migration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tallyhouse.functions.numbers import usd_sum
from tallyhouse.operators.frames import union_all
from tallyhouse.plans import fraud, fx, schema
from tallyhouse.plans.load import LoadPlan

_POLICY_INDEPENDENT_TABLES = (schema.FACT_APP_EVENTS, schema.DIM_FX_RATES)


def volume_by_rate_origin(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate local-currency transaction volume by currency, month and FX rate origin.

    ``origin`` comes from the daily rate, or is 'outside' for dates outside the range of the FX series.
    """
    local_txns = transactions.filter(col("currency").isin(*fx.QUOTE_COLUMNS))
    daily = local_txns.groupBy("currency", "date").agg(
        expr("count(*) AS txns"), expr("sum(amount_usd) AS usd")
    )
    daily_with_origin = daily.join(rates, ["currency", "date"], "left").fillna(
        {"origin": "outside"}
    )
    return daily_with_origin.groupBy(
        "currency", expr("trunc(date, 'month') AS month_start"), "origin"
    ).agg(expr("sum(txns) AS txn_count"), usd_sum("usd").alias("volume_usd"))


def compare_load_policies(current_plan: LoadPlan, other_plan: LoadPlan) -> DataFrame:
    """Count changed rows for each star schema column that differs between two load policies.

    Both plans must read the same extracts. Policies do not affect which rows are retained, so keys match one-to-one.
    With equal fraud thresholds, transactions only diverge at the labelling step, so both policies' labels are
    computed in a single pass.
    """
    plans = {"ours": current_plan, "theirs": other_plan}

    def align_rows(table: schema.Table, value_cols: list[str]) -> DataFrame:
        if (
            table == schema.FACT_TRANSACTIONS
            and current_plan.policy.fraud == other_plan.policy.fraud
        ):
            postings = current_plan.measured_postings
            for side, plan in plans.items():
                postings = fraud.with_fraud_labels(postings, plan.policy).withColumn(
                    side, struct(*value_cols)
                )
            return postings
        current_df, other_df = (
            plan[table.name].select(*table.key, struct(*value_cols).alias(side))
            for side, plan in plans.items()
        )
        return current_df.join(other_df, list(table.key))

    def count_differences(table: schema.Table) -> DataFrame:
        value_cols = [name for name in table.columns if name not in table.key]
        count_exprs = (
            f"count_if(NOT (ours.{name} <=> theirs.{name})) AS {name}"
            for name in value_cols
        )
        totals = align_rows(table, value_cols).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count", *count_exprs
        )
        return totals.unpivot(
            ["table_name", "row_count"], value_cols, "column_name", "changed_rows"
        )

    diffs = union_all(
        count_differences(table)
        for table in schema.STAR_TABLES
        if table not in _POLICY_INDEPENDENT_TABLES
    )
    return diffs.filter("changed_rows > 0").select(
        "table_name", "column_name", "changed_rows", "row_count"
    )
