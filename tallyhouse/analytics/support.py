"""Call centre analytics: ticket backlog, agent metrics, and tickets opened after app failures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lead

from tallyhouse.functions.temporal import DAY, WEEK, to_seconds
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ordered import BlockedWindow
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.scratch import stage


def backlog_daily(tickets: DataFrame) -> DataFrame:
    """Count opened, closed and open tickets per country and day. Close times are clamped to at least the open time."""
    open_date_sql = "CAST(created_at AS DATE)"
    close_date_sql = (
        "CAST(if(resolved_at < created_at, created_at, resolved_at) AS DATE)"
    )
    status_changes = tickets.filter("created_at IS NOT NULL").selectExpr(
        "country",
        f"stack(2, {open_date_sql}, 1, 0, {close_date_sql}, 0, 1) AS (date, opened, closed)",
    )
    daily_counts = (
        status_changes.filter("date IS NOT NULL")
        .groupBy("country", "date")
        .agg(expr("sum(opened) AS opened"), expr("sum(closed) AS closed"))
    )
    by_date = Window.partitionBy("country").orderBy("date")
    running_backlog = daily_counts.withColumns(
        {
            "backlog": expr("sum(opened - closed)").over(by_date),
            "next_busy": lead("date").over(by_date),
        }
    )
    all_days = running_backlog.selectExpr(
        "*", "explode(sequence(0, coalesce(datediff(next_busy, date) - 1, 0))) AS quiet"
    )
    return all_days.selectExpr(
        "country",
        "date_add(date, quiet) AS date",
        "if(quiet = 0, opened, 0) AS opened",
        "if(quiet = 0, closed, 0) AS closed",
        "backlog",
    )


def _median_resolution_minutes(tickets: DataFrame) -> DataFrame:
    """Compute each agent's exact median resolution time in minutes, using a histogram instead of sorting tickets."""
    by_duration = BlockedWindow(["agent_id"], ["seconds"])
    histogram = by_duration.split(
        tickets.filter("seconds >= 0")
        .groupBy("agent_id", "seconds")
        .agg(expr("count(*) AS n"))
    )
    cumulative_counts = by_duration.with_running_total(
        histogram, col("n"), "reached", "timed"
    )
    median_bins = cumulative_counts.filter(
        "2 * reached >= timed AND 2 * (reached - n) <= timed"
    )
    return median_bins.groupBy("agent_id").agg(
        expr("avg(seconds) / 60 AS median_minutes")
    )


def _tickets_with_repeat_contact(tickets: DataFrame) -> DataFrame:
    """Return tickets followed within a week by another from the same customer in the same category."""
    partition_keys = ["customer_id", "category"]
    timestamped_tickets = tickets.filter("t IS NOT NULL")
    timeline = Timeline(partition_keys, 0, WEEK)
    ticket_counts = timestamped_tickets.groupBy(*partition_keys, "t").agg(
        expr("count(*) AS n")
    )
    aggregations = {"follow_ups": timeline.total("n", 1, WEEK)}
    return timeline.answer(
        timestamped_tickets, "ticket_id", ticket_counts, aggregations
    ).filter("follow_ups > 0")


def agent_scorecard(tickets: DataFrame) -> DataFrame:
    """Compute each agent's ticket count, median resolution time, satisfaction, escalations and repeat contacts."""
    with_durations = stage(
        tickets.withColumn("t", to_seconds("created_at")).selectExpr(
            "ticket_id",
            "agent_id",
            "customer_id",
            "category",
            "satisfaction",
            "resolution",
            "t",
            "CAST(resolved_at - created_at AS BIGINT) AS seconds",
        )
    )
    metric_inputs = union_all(
        [
            with_durations,
            _median_resolution_minutes(with_durations),
            _tickets_with_repeat_contact(with_durations).select(
                "agent_id", "follow_ups"
            ),
        ]
    )
    return metric_inputs.groupBy("agent_id").agg(
        expr("count(ticket_id) AS tickets"),
        expr("max(median_minutes) AS median_resolution_min"),
        expr("avg(satisfaction) AS avg_satisfaction"),
        expr("count_if(resolution = 'escalated') AS escalated_count"),
        expr("count(follow_ups) AS repeat_count"),
    )


def tickets_after_app_failure(tickets: DataFrame, events: DataFrame) -> DataFrame:
    """Return tickets opened within a day after the customer had an app failure, each with the latest such failure."""
    opened_tickets = tickets.filter("created_at IS NOT NULL").select(
        "ticket_id", "customer_id", "category", to_seconds("created_at").alias("t")
    )
    failures = (
        events.filter("success = 0 AND ts IS NOT NULL")
        .groupBy("customer_id", to_seconds("ts").alias("t"))
        .agg(
            expr("count(*) AS n"),
            expr("min(struct(event_id, event_type, app_version)) AS event"),
        )
    )
    timeline = Timeline(["customer_id"], DAY, 0)
    aggregations = {
        "failure_count": timeline.total("n", -DAY, 0),
        "latest": timeline.latest("event", -DAY, 0),
    }
    matched_tickets = timeline.answer(
        opened_tickets, "ticket_id", failures, aggregations
    ).filter("failure_count > 0")
    return matched_tickets.selectExpr(
        "ticket_id",
        "category",
        "failure_count",
        "latest.value.*",
        "t - latest.t AS lag_sec",
    )
