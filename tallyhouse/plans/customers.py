"""Clean the customer master and resolve CRM records against it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower, upper

from tallyhouse.config import DEFAULT_POLICY, Policy
from tallyhouse.functions.codes import (
    country_code,
    customer_id_from_number,
    segment_code,
)
from tallyhouse.functions.text import empty_to_null, title_case
from tallyhouse.operators.dedup import keep_first, keep_last
from tallyhouse.operators.lookup import HotKeySalter, broadcast_if_small, lookup
from tallyhouse.plans import fields
from tallyhouse.plans.schema import CRM_COLUMNS, DIM_CUSTOMER, MASTER_COLUMNS
from tallyhouse.sources import layouts

CRM_RECORD_COLUMNS = (
    "row_no",
    "crm_id",
    "customer_id",
    "match_method",
    "email",
    "phone",
    "segment_crm",
    "assigned_exec",
    "last_contact",
    "nps_score",
    "churn_risk",
    "products_count",
)


def clean_customers(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Standardise the names, dates and codes in every row of the customer extract."""
    columns = {
        "customer_id": col("cust_id"),
        "first_name": title_case("nombre"),
        "last_name": title_case("apellido"),
        "dob": fields.BIRTH_DATE.parse(policy),
        "country": country_code("raw_pais"),
        "city": title_case("ciudad"),
        "segment": segment_code("raw_segmento", policy.legacy),
        "registered_at": fields.REGISTRATION_DATE.parse(policy),
        "status": upper("estado"),
        "reject_reason": expr("CAST(NULL AS STRING)"),
    }
    return (
        fields.trim_text(raw, layouts.CUSTOMERS)
        .withColumns(columns)
        .selectExpr("row_no", "raw", *columns)
    )


def get_first_registrations(customers: DataFrame) -> DataFrame:
    """Return the first row per customer. A row with an unknown country is rejected, not replaced by a later one."""
    reject_reason = expr("if(country IS NULL, 'unknown_country', NULL)")
    return keep_first(customers, ["customer_id"]).withColumn(
        "reject_reason", reject_reason
    )


def clean_crm(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Parse every CRM record into typed columns and add ``number_ref``, the customer id derived from ``crm_id``."""
    columns = {
        "number_ref": customer_id_from_number("crm_id"),
        "core_ref": empty_to_null("core_ref"),
        "crm_name": lower("full_name"),
        "email": empty_to_null("email"),
        "phone": empty_to_null("phone"),
        "segment_crm": segment_code("raw_segment", policy.legacy),
        "assigned_exec": empty_to_null("assigned_exec"),
        "last_contact": fields.LAST_CONTACT.parse(policy),
        "nps_score": fields.NPS.parse(),
        "churn_risk": lower("churn_risk"),
        "products_count": fields.PRODUCTS_COUNT.parse(),
    }
    return (
        fields.trim_text(raw, layouts.CRM)
        .withColumns(columns)
        .selectExpr("row_no", "crm_id", *columns)
    )


def resolve_identities(crm: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_id`` and ``match_method``. A valid ``core_ref`` takes precedence over ``number_ref``."""
    joined = crm
    for join_key in ("core_ref", "number_ref"):
        customer_ids = customers.selectExpr(
            f"customer_id AS {join_key}", f"customer_id AS by_{join_key}"
        )
        joined = lookup(
            joined, customer_ids, [join_key], hot_keys=HotKeySalter(crm, [join_key])
        )
    return joined.selectExpr(
        *crm.columns,
        "coalesce(by_core_ref, by_number_ref) AS customer_id",
        "nvl2(by_core_ref, 'core_ref', nvl2(by_number_ref, 'reconstructed', 'unresolved')) AS match_method",
    )


def get_latest_crm_records(crm: DataFrame) -> DataFrame:
    """Return the latest resolved CRM record for each customer."""
    return keep_last(crm.filter("customer_id IS NOT NULL"), ["customer_id"])


def enrich_customers(customers: DataFrame, crm: DataFrame) -> DataFrame:
    """Build the customer dimension using the latest CRM record. Its nulls are not filled from older records."""
    latest_crm = broadcast_if_small(
        get_latest_crm_records(crm).select("customer_id", *CRM_COLUMNS)
    )
    return (
        customers.select(*MASTER_COLUMNS)
        .join(latest_crm, "customer_id", "left")
        .select(*DIM_CUSTOMER.columns)
    )
