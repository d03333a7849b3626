"""Estimate match probabilities for uncertain links between CRM records and customers (Fellegi and Sunter, 1969)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    lag,
    lit,
    lower,
    pmod,
    struct,
    trim,
    xxhash64,
)

from tallyhouse.analytics.identity import customers_without_crm
from tallyhouse.functions.text import full_name
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.lookup import lookup, salted_join
from tallyhouse.operators.similarity import find_similar_texts
from tallyhouse.sources.scratch import stage

# Non-matches are sampled within hash buckets of about this many trusted links.
NEGATIVE_SAMPLING_BUCKET_SIZE = 10_000

_NAME_AGREEMENT = """
    CASE WHEN crm_name = '' OR core_name = '' THEN 'missing'
         WHEN crm_name = core_name THEN 'same'
         WHEN levenshtein(crm_name, core_name, 1) >= 0 THEN 'one_edit'
         WHEN levenshtein(crm_name, core_name, 2) >= 0 THEN 'two_edits'
         WHEN arrays_overlap(split(crm_name, ' +'), split(core_name, ' +')) THEN 'shared_word'
         ELSE 'different' END
"""
_SEGMENT_AGREEMENT = """
    CASE WHEN segment IN ('', 'unknown') OR segment_crm IN ('', 'unknown') THEN 'missing'
         WHEN segment = segment_crm THEN 'same'
         ELSE 'different' END
"""
_COMPARISONS = {
    "name_agreement": _NAME_AGREEMENT,
    "segment_agreement": _SEGMENT_AGREEMENT,
}


def _with_agreement_levels(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {name: expr(level_sql) for name, level_sql in _COMPARISONS.items()}
    )


def _training_pairs(trusted_links: DataFrame) -> DataFrame:
    """Label trusted links as matches, and pair their records with random other customers as non-matches."""
    bucket = pmod(
        F.hash("row_no"),
        lit(trusted_links.count() // NEGATIVE_SAMPLING_BUCKET_SIZE + 1),
    )
    bucket_window = Window.partitionBy(bucket).orderBy(xxhash64("row_no"))
    paired = trusted_links.withColumn(
        "other", lag(struct("customer_id", "core_name", "segment")).over(bucket_window)
    )
    non_matches = paired.filter("other.customer_id != customer_id").select(
        "crm_name", "segment_crm", "other.*"
    )
    pairs = [
        trusted_links.withColumn("is_match", lit(True)),
        non_matches.withColumn("is_match", lit(False)),
    ]
    return _with_agreement_levels(union_all(pairs))


def _likelihood_ratios(pair_counts: DataFrame, comparison: str) -> DataFrame:
    """Compute the smoothed match to non-match likelihood ratio for each agreement level of a comparison."""
    levels = pair_counts.groupBy(comparison).agg(
        expr("sum(matches) + 0.5D AS m"), expr("sum(others) + 0.5D AS u")
    )
    class_ratio = pair_counts.selectExpr(
        "(sum(others) + 1) / (sum(matches) + 1)"
    ).scalar()
    return levels.select(
        comparison, (expr("m / u") * class_ratio).alias(f"{comparison}_ratio")
    )


def _fuzzy_name_candidates(crm: DataFrame, unmatched_customers: DataFrame) -> DataFrame:
    """Pair each unresolved CRM record with every unmatched customer whose name is within edit distance 2."""
    unresolved = crm.filter("customer_id IS NULL").selectExpr(
        "row_no", "crm_name AS left_text"
    )
    similar_names = find_similar_texts(
        unresolved.selectExpr("left_text AS text").distinct(),
        unmatched_customers.select("text").distinct(),
    )
    candidates = stage(lookup(unresolved, stage(similar_names), ["left_text"], "inner"))
    customer_names = unmatched_customers.withColumnRenamed("text", "right_text")
    return salted_join(
        candidates, customer_names, ["right_text"], ["row_no"], ["customer_id"]
    )


def _weak_links(crm: DataFrame, customers: DataFrame) -> DataFrame:
    """Return candidate links supported by a single piece of evidence, with their prior odds."""
    id_links = crm.filter(
        "customer_id IS NOT NULL AND NOT (core_ref <=> number_ref)"
    ).selectExpr(
        "row_no",
        "stack(2, 'core_ref', core_ref, 'crm_number', number_ref) AS (link_basis, customer_id)",
        "1D AS prior_odds",
    )
    # Fuzzy matching searches all unmatched customers, so each candidate has low prior odds.
    unmatched = stage(
        customers_without_crm(customers, crm).select("customer_id", "text")
    )
    name_links = _fuzzy_name_candidates(crm, unmatched).selectExpr(
        "row_no",
        "'similar_name' AS link_basis",
        "customer_id",
        f"1 / {max(unmatched.count(), 1)} AS prior_odds",
    )
    return union_all([id_links, name_links]).filter("customer_id IS NOT NULL")


def identity_links(crm: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute ``match_probability`` for each link based only on a stated ID, a CRM number or a similar name.

    Records whose stated ID and CRM number agree are used to estimate how names and segments vary
    between the two systems. The candidate probabilities for each record sum to less than 1.
    """
    customers = stage(
        customers.select("customer_id", "first_name", "last_name", "segment")
    )
    crm = stage(
        crm.select(
            "row_no",
            "crm_id",
            "core_ref",
            "number_ref",
            "customer_id",
            "crm_name",
            "segment_crm",
        )
    )
    profiles = customers.select(
        "customer_id", trim(lower(full_name())).alias("core_name"), "segment"
    )
    trusted_links = lookup(
        crm.filter("core_ref = number_ref"), profiles, ["customer_id"], "inner"
    )
    pair_counts = stage(
        _training_pairs(trusted_links)
        .groupBy(*_COMPARISONS)
        .agg(
            expr("count_if(is_match) AS matches"),
            expr("count_if(NOT is_match) AS others"),
        )
    )

    candidates = _weak_links(crm, customers).join(crm.drop("customer_id"), "row_no")
    links = _with_agreement_levels(
        lookup(stage(candidates), profiles, ["customer_id"], "inner")
    )
    # A comparison has at most six levels, so its ratios are always small enough to broadcast.
    for comparison in _COMPARISONS:
        links = links.join(
            broadcast(_likelihood_ratios(pair_counts, comparison)), comparison, "left"
        )
    odds = expr(
        " * ".join(
            [
                "prior_odds",
                *(f"coalesce({comparison}_ratio, 1)" for comparison in _COMPARISONS),
            ]
        )
    )
    # Sum in a fixed order so that the floating-point result does not depend on shuffle order.
    ordered_window = Window.partitionBy("row_no").orderBy(odds)
    candidate_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    probability = odds / (1 + F.sum(odds).over(candidate_window))
    return links.select(
        "row_no",
        "crm_id",
        "customer_id",
        "link_basis",
        *_COMPARISONS,
        probability.alias("match_probability"),
    )
