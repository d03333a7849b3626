"""Cluster customers by their banking channel usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr

from tallyhouse.plans.schema import LEDGER_CHANNELS
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import TableStore

SEGMENT_CENTRES = "segment_centres"
SHARES = tuple(f"{channel}_share" for channel in LEDGER_CHANNELS)

MIN_TRANSACTIONS = 5

# K-means has converged once an iteration reassigns at most this fraction of customers.
CONVERGENCE_THRESHOLD = 0.01


def channel_shares(transactions: DataFrame) -> DataFrame:
    """Compute transaction shares per standard channel for customers with at least ``MIN_TRANSACTIONS`` in them."""
    share_exprs = (
        expr(f"count_if(channel = '{channel}') / count(*) AS {share}")
        for channel, share in zip(LEDGER_CHANNELS, SHARES)
    )
    customer_shares = (
        transactions.filter(col("channel").isin(*LEDGER_CHANNELS))
        .groupBy("customer_id")
        .agg(expr("count(*) AS n"), *share_exprs)
    )
    return customer_shares.filter(f"n >= {MIN_TRANSACTIONS}").drop("n")


def _nearest_cluster(centroids: dict[int, list[float]]) -> Column:
    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({share} - {value!r}D, 2)" for share, value in zip(SHARES, centroid)
        )

    distances = (
        f"struct({squared_distance_sql(centroid)} AS distance, {cluster_no} AS cluster_no)"
        for cluster_no, centroid in centroids.items()
    )
    return expr(f"array_min(array({', '.join(distances)})).cluster_no")


def channel_segments(transactions: DataFrame, store: TableStore) -> DataFrame:
    """Return each eligible customer's channel shares and ``cluster_no``, and store the centroids.

    Runs k-means initialised with a one-hot centroid per channel. The fixed initialisation makes the result
    deterministic and never worse than grouping customers by their main channel. Only the five centroids
    are collected to the driver in each iteration.
    """
    customers = stage(channel_shares(transactions))
    mean_exprs = [avg(share).alias(share) for share in SHARES]
    assignment = _nearest_cluster(
        {
            cluster_no: [float(share == main_share) for share in SHARES]
            for cluster_no, main_share in enumerate(SHARES)
        }
    )
    clusters = (
        customers.groupBy(assignment.alias("cluster_no")).agg(*mean_exprs).collect()
    )
    while clusters:
        new_assignment = _nearest_cluster(
            {
                row.cluster_no: [round(row[share], 9) for share in SHARES]
                for row in clusters
            }
        )
        count_exprs = (
            count_if(new_assignment != assignment).alias("moved"),
            count("*").alias("members"),
        )
        clusters = (
            customers.groupBy(new_assignment.alias("cluster_no"))
            .agg(*mean_exprs, *count_exprs)
            .collect()
        )
        if sum(row.moved for row in clusters) <= CONVERGENCE_THRESHOLD * sum(
            row.members for row in clusters
        ):
            break
        assignment = new_assignment

    clustered = customers.withColumn("cluster_no", assignment)
    store.replace(
        SEGMENT_CENTRES,
        clustered.groupBy("cluster_no").agg(count("*").alias("customers"), *mean_exprs),
    )
    return clustered
