"""Tests that each model outperforms its baseline on held-out data and handles edge cases."""

from bisect import bisect_left, bisect_right
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from tallyhouse.learning import training
from tallyhouse.learning.segments import SEGMENT_CENTRES, SHARES
from tallyhouse.learning.ticket_categories import CATEGORIES
from tallyhouse.learning.training import MODEL_QUALITY, ModelRegistry, learn_probability
from tallyhouse.queries import learning, plan_load
from tallyhouse.session import overridden
from tallyhouse.sources.store import TableStore
from tests.support import (
    read_extracts,
    collect_rows,
    collect_sorted_tuples,
    write_extracts,
)

CHURN_LABELS = {"high": True, "medium": False, "low": False}
DEFAULT_LABELS = {
    "defaulted": True,
    "written_off": True,
    "restructured": True,
    "active": False,
    "paid_off": False,
}


def area_under_roc(labelled_scores) -> float:
    labelled_scores = list(labelled_scores)
    negatives = sorted(score for label, score in labelled_scores if not label)
    concordant_counts = [
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for label, score in labelled_scores
        if label
    ]
    return mean(concordant_counts) / len(negatives)


@pytest.mark.parametrize(
    "query, margin",
    [
        (learning.learn_fraud_score, 0.05),
        (learning.learn_churn_risk, 0.02),
        (learning.learn_loan_default, 0.02),
    ],
)
def test_model_auc_exceeds_baseline(spark, large_sample_dir, tmp_path, query, margin):
    predictions = query(spark, large_sample_dir, tmp_path)
    assert predictions.filter("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty()
    auc = area_under_roc(
        predictions.filter("split = 'test'").select("label", "score").collect()
    )
    metrics = {
        row["scorer"]: row
        for row in collect_rows(TableStore(spark, tmp_path).snapshot()[MODEL_QUALITY])
    }
    assert metrics["score"]["value"] == pytest.approx(auc)
    assert auc >= metrics["baseline"]["value"] + margin
    assert PipelineModel.load(metrics["score"]["model_path"]).stages


@pytest.mark.usefixtures("as_if_large")
def test_auc_is_exact_when_scores_span_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id % 7 * 400 < id AS label", "id DIV 2 AS fine", "id DIV 2000 AS coarse"
    )
    auc_by_scorer = dict(
        collect_sorted_tuples(
            training.area_under_roc(df, ["fine", "coarse"]), "scorer", "value"
        )
    )
    expected = {
        name: area_under_roc(df.select("label", name).collect())
        for name in ("fine", "coarse")
    }
    assert auc_by_scorer == pytest.approx(expected)
    assert collect_sorted_tuples(
        training.area_under_roc(df.limit(0), ["fine"]), "value", "test_rows"
    ) == [(None, 0)]


@pytest.fixture
def blank_dir(tmp_path) -> str:
    """Write extracts for one customer with a loan and a ticket that have only their keys populated."""
    return write_extracts(
        tmp_path / "blank",
        core_customers=[{"cust_id": "C1", "pais": "AR"}],
        loan_records=[{"loan_id": "L1", "customer_ref": "C1"}],
        call_tickets=[{"ticket_id": "T1", "customer_id": "C1"}],
    )


def test_models_predict_without_training_data(spark, blank_dir):
    assert learning.learn_loan_default(spark, blank_dir).collect() == [
        ("L1", "unlabelled", None, 0.5)
    ]
    assert learning.learn_churn_risk(spark, blank_dir).collect() == [
        ("C1", "unlabelled", None, 0.5)
    ]
    assert (
        learning.learn_ticket_category(spark, blank_dir).first().predicted in CATEGORIES
    )


def test_saved_model_scores_new_data_without_retraining(
    spark, blank_dir, bank_dir, tmp_path
):
    learning.learn_loan_default(spark, blank_dir, tmp_path / "models")
    predictions = learning.learn_loan_default(
        spark, bank_dir, tmp_path / "models", retrain=False
    )
    assert predictions.select("score").distinct().collect() == [(0.5,)]


def test_ticket_categories(spark, large_sample_dir, tmp_path):
    tickets = collect_rows(
        learning.learn_ticket_category(spark, large_sample_dir, tmp_path)
    )
    assert {ticket["predicted"] for ticket in tickets} == set(CATEGORIES)
    accuracy = mean(
        ticket["predicted"] == ticket["label"]
        for ticket in tickets
        if ticket["split"] == "test"
    )
    assert accuracy >= 0.7
    assert TableStore(spark, tmp_path).snapshot()[
        MODEL_QUALITY
    ].first().value == pytest.approx(accuracy)


def test_segment_clusters_are_compact_and_converged(spark, sample_dir, tmp_path):
    customers = collect_rows(
        learning.learn_customer_segments(spark, sample_dir, tmp_path)
    )
    shares = np.array([[customer[share] for share in SHARES] for customer in customers])
    clusters = np.array([customer["cluster_no"] for customer in customers])

    def compute_centroid_distances(assignments):
        cluster_ids, cluster_indices = np.unique(assignments, return_inverse=True)
        centroids = np.array(
            [
                shares[assignments == cluster_id].mean(axis=0)
                for cluster_id in cluster_ids
            ]
        )
        squared_distances = ((shares[:, None, :] - centroids) ** 2).sum(axis=2)
        return squared_distances[
            np.arange(len(shares)), cluster_indices
        ], squared_distances.min(axis=1)

    assigned_distances, nearest_distances = compute_centroid_distances(clusters)
    assert (
        assigned_distances.sum()
        <= compute_centroid_distances(shares.argmax(axis=1))[0].sum()
    )
    assert np.mean(assigned_distances <= nearest_distances) >= 0.98
    assert TableStore(spark, tmp_path).snapshot()[SEGMENT_CENTRES].count() == len(
        set(clusters)
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_sample_dir):
    days = collect_rows(learning.forecast_channel_volume(spark, large_sample_dir))
    errors = {
        name: sum(abs(day[name] - day["actual"]) for day in days)
        for name in ("forecast", "baseline")
    }
    assert errors["forecast"] < errors["baseline"]


def get_latest_findings(
    folder: str, table: str, key_col: str, finding_col: str
) -> dict:
    reviews = pq.read_table(f"{folder}/{table}.parquet").sort_by("row_no").to_pylist()
    return {
        (row[key_col] or "").strip(): row[finding_col]
        for row in reviews
        if row[finding_col] is not None
    }


def test_anomaly_model_detects_confirmed_fraud_missed_by_rules(
    spark, large_sample_dir, tmp_path
):
    """Investigators labelled accounts using the ledger and its backfill, so the model is given both."""
    raw = read_extracts(large_sample_dir)
    raw["ledger_entries"] += pq.read_table(
        f"{large_sample_dir}/ledger_backfill.parquet"
    ).to_pylist()
    folder = write_extracts(tmp_path, **raw)
    ranked = collect_rows(
        learning.learn_account_anomalies(spark, folder).orderBy("anomaly_rank")
    )
    assert [row["anomaly_rank"] for row in ranked] == list(range(1, len(ranked) + 1))

    flagged_accounts = set(
        collect_sorted_tuples(
            plan_load(spark, folder).transactions.filter("fraud_flag = 1"), "account_id"
        )
    )
    labels = get_latest_findings(
        large_sample_dir, "account_reviews", "acc_num", "confirmed"
    )
    scores = {row["account_id"]: row["anomaly_score"] for row in ranked}
    reviewed = [
        (label, scores[key], (key,) in flagged_accounts)
        for key, label in labels.items()
        if key in scores
    ]
    rules_auc = area_under_roc((label, is_flagged) for label, _, is_flagged in reviewed)
    assert area_under_roc((label, score) for label, score, _ in reviewed) > max(
        rules_auc + 0.05, 0.7
    )
    assert (
        area_under_roc(
            (label, score) for label, score, is_flagged in reviewed if not is_flagged
        )
        > 0.7
    )


def test_anomaly_model_detects_injected_card_testing_missed_by_rules(
    spark, sample_dir, tmp_path
):
    """Simulate card testing with small online purchases at night, too far apart to trigger the velocity rule."""
    raw = read_extracts(sample_dir)
    raw["core_accounts"].append(
        {"acc_num": "PLANTED", "cust_id": "C00001", "moneda": "USD"}
    )
    purchase = {
        "acc_num": "PLANTED",
        "txn_type": "purchase",
        "channel": "online",
        "amount": "1.50",
    }
    raw["ledger_entries"] += [
        purchase | {"txn_id": f"P{n}", "txn_time": f"2023-05-05T03:{n}0"}
        for n in range(6)
    ]
    ranked = learning.learn_account_anomalies(spark, write_extracts(tmp_path, **raw))
    injected_account = ranked.filter("account_id = 'PLANTED'").first()
    assert (
        not injected_account.rule_flagged
        and injected_account.anomaly_rank <= 0.05 * ranked.count()
    )


def test_identity_links_distinguish_true_and_false_matches(spark, sample_dir, tmp_path):
    """Clear ``core_ref`` on some records and give half of them another customer's ``crm_id``."""
    raw = read_extracts(sample_dir)
    trusted_records = [
        (position, record)
        for position, record in enumerate(raw["crm_records"], start=1)
        if record["core_ref"] == f"C{record['crm_id']:0>5}"
    ]
    corrupted_records = trusted_records[:200]
    is_true_match = {}
    for index, (row_no, record) in enumerate(corrupted_records):
        is_true_match[row_no] = index % 2 == 0
        record.update(
            core_ref="",
            crm_id=(
                record["crm_id"]
                if is_true_match[row_no]
                else trusted_records[-index][1]["crm_id"]
            ),
        )

    links = collect_rows(
        learning.learn_identity_links(spark, write_extracts(tmp_path, **raw))
    )
    assert all(0 < link["match_probability"] < 1 for link in links)
    is_correct = [
        (link["match_probability"] > 0.5) == is_true_match[link["row_no"]]
        for link in links
        if link["row_no"] in is_true_match
    ]
    assert len(is_correct) > 190 and mean(is_correct) > 0.95


def test_same_name_candidate_scores_are_independent_of_partition_count(
    spark, sample_dir, tmp_path
):
    raw = read_extracts(sample_dir)
    shared_fields = {"nombre": "Zyx", "apellido": "Wvutsr", "pais": "AR"}
    raw["core_customers"].append(shared_fields | {"cust_id": "N1", "segmento": "SME"})
    raw["core_customers"].append(shared_fields | {"cust_id": "N2", "segmento": "CORP"})
    raw["crm_records"].append(
        {"crm_id": "unknown", "full_name": "Zyx Wvutsr", "segment": "Corp"}
    )
    folder = write_extracts(tmp_path, **raw)
    results = []
    for partitions in ("4", "37"):
        with overridden(spark, {"spark.sql.shuffle.partitions": partitions}):
            links = learning.learn_identity_links(spark, folder)
            results.append(
                collect_sorted_tuples(
                    links, "row_no", "customer_id", "match_probability"
                )
            )
    assert results[0] == results[1]
    probabilities = {
        customer: prob
        for row_no, customer, prob in results[0]
        if row_no == len(raw["crm_records"])
    }
    assert (
        probabilities["N2"] > 0.5 > probabilities["N1"] > 0
        and sum(probabilities.values()) < 1
    )


def test_null_features_are_handled_consistently_in_training_and_scoring(spark):
    df = spark.range(400).selectExpr("id", "id % 4 = 0 AS label", "'train' AS split")
    predictions = learn_probability(
        "gaps",
        df,
        "id",
        {"contact": "if(label, NULL, 'known')"},
        "0",
        ModelRegistry(spark),
    )
    assert all(
        (score > 0.5) == label
        for label, score in collect_sorted_tuples(predictions, "label", "score")
    )
