"""Entity resolution: duplicate customers, unmatched CRM records, CRM/core mismatches and shared contacts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lower

from tallyhouse.functions.text import full_name, trim_whitespace
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.lookup import broadcast_if_small, lookup, salted_join
from tallyhouse.operators.similarity import find_similar_texts
from tallyhouse.plans.customers import get_latest_crm_records
from tallyhouse.sources.scratch import stage

# An email or phone number shared by more customers than this is treated as a placeholder.
MAX_CUSTOMERS_PER_CONTACT = 20

# Names are only compared between customer records that match on these columns.
_BLOCKING_KEY = ["country", "city", "dob"]


def _customers_with_full_name(customers: DataFrame) -> DataFrame:
    """Filter to customers with a first and last name, and add the lowercase full name as ``text``."""
    return customers.filter("first_name != '' AND last_name != ''").withColumn(
        "text", lower(full_name())
    )


def _find_similar_names_in_blocks(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the customers that share a blocking key, and the pairs of similar names within each block."""
    candidates = stage(
        _customers_with_full_name(customers)
        .filter("dob IS NOT NULL")
        .select("customer_id", *_BLOCKING_KEY, "text")
    )
    shared_blocks = candidates.groupBy(_BLOCKING_KEY).count().filter("count > 1")
    candidates = stage(
        lookup(candidates, shared_blocks, _BLOCKING_KEY, "left_semi", ["customer_id"])
    )
    names = candidates.select(*_BLOCKING_KEY, "text").distinct()
    return candidates, stage(find_similar_texts(names, names, _BLOCKING_KEY))


def duplicate_candidates(customers: DataFrame) -> DataFrame:
    """Return customer pairs with the same country, city and birth date whose names are within edit distance 2.

    Only similar names are joined, so the join stays cheap even if a whole city shares a placeholder birth date.
    """
    candidates, name_pairs = _find_similar_names_in_blocks(customers)
    left = candidates.selectExpr(
        *_BLOCKING_KEY, "text AS left_text", "customer_id AS customer_id_a"
    )
    right = candidates.selectExpr(
        *_BLOCKING_KEY, "text AS right_text", "customer_id AS customer_id_b"
    )
    left_matches = stage(
        lookup(
            left, name_pairs, [*_BLOCKING_KEY, "left_text"], "inner", ["customer_id_a"]
        )
    )
    pairs = salted_join(
        left_matches,
        right,
        [*_BLOCKING_KEY, "right_text"],
        ["customer_id_a"],
        ["customer_id_b"],
    )
    return pairs.filter("customer_id_a < customer_id_b").select(
        "customer_id_a", "customer_id_b", "edit_distance"
    )


def with_person_id(customers: DataFrame) -> DataFrame:
    """Add ``person``, an ID shared by all customers in a connected component of duplicate candidates.

    Customers with the same name in a block link to the lowest ID, avoiding a pairwise explosion on common names.
    """
    candidates, name_pairs = _find_similar_names_in_blocks(customers)
    representatives = stage(
        candidates.groupBy(*_BLOCKING_KEY, "text").agg(
            expr("min(customer_id) AS holder")
        )
    )
    sources, targets = (
        representatives.selectExpr(
            *_BLOCKING_KEY, f"text AS {side}_text", f"holder AS {endpoint}"
        )
        for side, endpoint in (("left", "source"), ("right", "target"))
    )
    exact_matches = candidates.selectExpr(
        *_BLOCKING_KEY, "text AS right_text", "customer_id AS source"
    )
    matches = union_all(
        [exact_matches, name_pairs.join(sources, [*_BLOCKING_KEY, "left_text"])]
    )
    edges = lookup(
        matches, targets, [*_BLOCKING_KEY, "right_text"], "inner", ["source"]
    ).filter("source != target")
    components = stage(connected_components(edges)).withColumnRenamed(
        "node", "customer_id"
    )
    clustered = customers.join(broadcast_if_small(components), "customer_id", "left")
    return clustered.withColumn("person", coalesce("component", "customer_id")).drop(
        "component"
    )


def customers_without_crm(customers: DataFrame, crm: DataFrame) -> DataFrame:
    """Return customers that have a full name but no matching CRM record."""
    return _customers_with_full_name(customers).join(
        broadcast_if_small(crm.select("customer_id").distinct()),
        "customer_id",
        "left_anti",
    )


def match_orphan_crm(crm: DataFrame, customers: DataFrame) -> DataFrame:
    """Fuzzy-match each orphan CRM record to the unmatched customer with the closest name within edit distance 2.

    Ties are broken by lowest ID. Both sides are deduplicated by name before comparison.
    """
    orphans = stage(
        crm.filter("customer_id IS NULL").selectExpr(
            "row_no", "crm_id", "crm_name AS text"
        )
    )
    by_name = customers_without_crm(customers, crm).groupBy("text")
    candidate_names = stage(
        by_name.agg(
            expr("count(*) AS holders"), expr("min(customer_id) AS customer_id")
        )
    )
    name_pairs = find_similar_texts(orphans.select("text").distinct(), candidate_names)
    matches = name_pairs.join(
        candidate_names.withColumnRenamed("text", "right_text"), "right_text"
    )
    best_matches = matches.groupBy(expr("left_text AS text")).agg(
        expr("sum(holders) AS candidates"),
        expr("min(struct(edit_distance, customer_id)) AS best"),
    )
    return lookup(orphans, best_matches, ["text"]).selectExpr(
        "row_no",
        "crm_id",
        "coalesce(candidates, 0) AS candidate_count",
        "best.customer_id",
        "best.edit_distance",
    )


def crm_core_mismatches(customers: DataFrame, crm: DataFrame) -> DataFrame:
    """Return one row per customer and issue: no CRM record, or a segment or name mismatch with the latest one."""
    latest_crm = broadcast_if_small(
        get_latest_crm_records(crm).select("customer_id", "segment_crm", "crm_name")
    )
    core = customers.withColumn("core_name", lower(full_name())).withColumn(
        "core_name", trim_whitespace("core_name")
    )
    checks = core.join(latest_crm, "customer_id", "left").selectExpr(
        "customer_id",
        """stack(3, 'no_crm', crm_name IS NULL, CAST(NULL AS STRING), CAST(NULL AS STRING),
                    'segment', segment != segment_crm, segment, segment_crm,
                    'name', core_name != crm_name, core_name, crm_name) AS (issue, applies, core_value, crm_value)""",
    )
    return checks.filter("applies").drop("applies")


def contact_clusters(
    customers: DataFrame,
    crm: DataFrame,
    max_customers_per_contact: int = MAX_CUSTOMERS_PER_CONTACT,
) -> DataFrame:
    """Cluster customers transitively by shared email or phone, using the lowest customer ID as the cluster ID.

    Customers that share a contact are linked to the lowest ID among them rather than pairwise.
    """
    contacts = crm.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        "stack(2, 'email', lower(email), 'phone', regexp_replace(phone, '[^0-9]', '')) AS (kind, contact)",
    )
    contacts = stage(contacts.filter("contact != ''").distinct())
    counts = contacts.groupBy("kind", "contact").agg(
        expr("count(*) AS sharers"), expr("min(customer_id) AS target")
    )
    shared_contacts = counts.filter(
        f"sharers > 1 AND sharers <= {max_customers_per_contact}"
    )
    edges = lookup(
        contacts, shared_contacts, ["kind", "contact"], "inner", ["customer_id"]
    ).filter("customer_id != target")
    members = stage(
        connected_components(edges.selectExpr("customer_id AS source", "target"))
    )
    clusters = members.groupBy("component").agg(
        expr("min(node) AS cluster_id"), expr("count(*) AS cluster_size")
    )
    clustered = lookup(
        members, clusters, ["component"], "inner", ["node"]
    ).withColumnRenamed("node", "customer_id")
    return customers.join(
        broadcast_if_small(clustered), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(cluster_id, customer_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
