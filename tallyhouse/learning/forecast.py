"""Forecast daily transaction counts per country and channel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.operators.frames import union_all
from tallyhouse.sources.scratch import stage

SERIES = ("country", "channel")

# Exponential decay factor per week, giving a half-life of about four months.
WEEKLY_DECAY = 0.96

# The weighted row count at which a series' own weekday pattern and the bank-wide pattern have equal weight.
POOLING_ROWS = 500


def _weekday_forecasts(history: DataFrame) -> DataFrame:
    """Compute a ``forecast`` and ``baseline`` per series and weekday, from daily counts whose ``day`` is negative.

    A forecast is the series' recency-weighted weekly volume times the weekday's share of it. For
    low-volume series, that share is shrunk toward the pooled share across all series.
    """
    weighted = history.selectExpr(
        "*", "pmod(day, 7) AS weekday", "(-day - 1) DIV 7 AS weeks_ago"
    ).withColumn("weighted", expr(f"n * pow({WEEKLY_DECAY}D, weeks_ago)"))
    weekday_grid = (
        history.select(*SERIES, "origin")
        .distinct()
        .selectExpr("*", "explode(sequence(0, 6)) AS weekday")
    )
    weekday_totals = (
        union_all([weighted, weekday_grid])
        .groupBy(*SERIES, "origin", "weekday")
        .agg(
            expr("coalesce(sum(weighted), 0) AS own"),
            expr("max(weeks_ago) + 1 AS weeks"),
            expr("sum(if(weeks_ago = 0, n, 0)) AS baseline"),
        )
    )
    series_window = Window.partitionBy(*SERIES)
    series_totals = {
        "total": F.sum("own").over(series_window),
        "weeks": F.max("weeks").over(series_window),
    }
    pooled_shares = ", ".join(
        f"try_divide(sum(if(weekday = {day}, weighted, 0)), sum(weighted))"
        for day in range(7)
    )
    fitted = weekday_totals.withColumns(series_totals).withColumn(
        "pooled", weighted.selectExpr(f"array({pooled_shares})").scalar()
    )

    weekly_volume = f"total * (1 - {WEEKLY_DECAY}D) / (1 - pow({WEEKLY_DECAY}D, weeks))"
    weekday_share = f"(own + {POOLING_ROWS} * coalesce(pooled[weekday], 0)) / (total + {POOLING_ROWS})"
    return fitted.selectExpr(
        *SERIES,
        "origin",
        "weekday",
        "baseline",
        f"{weekly_volume} * {weekday_share} AS forecast",
    )


def backtest_volume_forecast(
    transactions: DataFrame, horizon_weeks: int = 4
) -> DataFrame:
    """Hold out the ledger's last ``horizon_weeks`` and return their forecasts, actuals and seasonal naive baseline."""
    with_country = transactions.withColumnRenamed("owner_country", "country")
    daily = stage(with_country.groupBy(*SERIES, "date").agg(expr("count(*) AS n")))
    first_test_day = daily.selectExpr(
        f"date_sub(max(date), {7 * horizon_weeks - 1})"
    ).scalar()
    with_day_offset = daily.withColumn("origin", first_test_day).selectExpr(
        "*", "datediff(date, origin) AS day"
    )
    test_days = _weekday_forecasts(with_day_offset.filter("day < 0")).selectExpr(
        "*", f"explode(sequence(0, {horizon_weeks - 1})) AS week"
    )
    forecasts = test_days.withColumn(
        "date", expr("date_add(origin, 7 * week + weekday)")
    )
    return forecasts.join(daily, [*SERIES, "date"], "left").selectExpr(
        *SERIES, "date", "coalesce(n, 0) AS actual", "baseline", "forecast"
    )
