"""Tests for the corpus queries and the pipeline on the sample tables."""

import html
import re
from collections import Counter
from statistics import mean

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import plain_sql, queries
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_round_trip
from tests.support import assert_same_rows, collect_rows, run_sql


def table(directory: str, name: str) -> list[dict]:
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "name", ["jaccard_groups", "top_k_neighbours", "substring_dedup"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(sample_dir, getattr(plain_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_perplexity_bands_agree_with_quality_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in table(sample_dir, "labels")}
    assessed = collect_rows(
        queries.quality_rules(spark, sample_dir).filter("NOT base_failed")
    )
    bad_pass_rate, good_pass_rate = (
        mean(row["kept"] for row in assessed if labels.get(row["doc_id"]) == label)
        for label in (0, 1)
    )
    assert bad_pass_rate < 0.1 and good_pass_rate > 0.98


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    true_langs = {row["doc_id"]: row["lang"] for row in table(sample_dir, "documents")}
    held_out = collect_rows(queries.language_id(spark, sample_dir).filter("held_out"))
    assert (
        mean(row["lang_pred"] == true_langs[row["doc_id"]] for row in held_out) > 0.99
    )


def test_main_text_matches_article_element(spark, sample_dir):
    def extract_article(page: dict) -> dict:
        markup = re.search("(?s)<article>(.*)</article>", page.pop("html"))[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        return page | {"text": text, "n_chars": len(text)}

    assert_same_rows(
        queries.main_text(spark, sample_dir),
        map(extract_article, table(sample_dir, "pages")),
    )


def test_reshard_produces_forty_balanced_shards(spark, sample_dir):
    assignments = collect_rows(queries.reshard(spark, sample_dir))
    sizes = Counter()
    for row in assignments:
        sizes[row["shard"]] += row["size"]
    assert sorted(row["doc_id"] for row in assignments) == sorted(
        row["doc_id"] for row in table(sample_dir, "documents")
    )
    assert sorted(sizes) == list(range(40)) and max(sizes.values()) < 1.05 * min(
        sizes.values()
    )


def run_and_capture_stages(spark, monkeypatch, directory) -> list[list[dict]]:
    """Run the pipeline and return each stage's input rows, followed by the final output."""
    inputs = []

    def capture_input(stage_fn):
        return lambda spark, docs, sf_dir: inputs.append(
            collect_rows(docs)
        ) or stage_fn(spark, docs, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES],
    )
    result = collect_rows(corpus_pipeline.run(spark, str(directory)))
    return [*inputs, result]


def test_pipeline_applies_every_stage_with_edge_case_rows(
    spark, sample_dir, tmp_path, monkeypatch
):
    rows = [tuple(row.values()) for row in table(sample_dir, "documents")[:300]]
    long_text = "\n".join(
        row["text"]
        for row in table(sample_dir, "documents")[300:]
        if row["lang"] == "fr"
    )
    rows += [*rows[:20], (None, None), (-1, ""), (-2, long_text), (-3, long_text)]
    docs = with_conflicting_columns(
        documents(spark, rows).selectExpr("*", "length(text) AS n_chars")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    *stage_inputs, packed = run_and_capture_stages(spark, monkeypatch, tmp_path)
    assert all(
        list(stage_rows[0]) == docs.columns
        and conflicting_columns_preserved(stage_rows)
        for stage_rows in stage_inputs
    )
    assert all(
        row["n_chars"] == len(row["text"])
        for stage_rows in stage_inputs[1:]
        for row in stage_rows
    )
    raw, filtered, deduped, trimmed, mixed = (
        [(row["doc_id"], row["text"]) for row in stage_rows]
        for stage_rows in stage_inputs
    )
    assert (-2, long_text) in set(filtered) < set(raw) and 0.7 * len(raw) < len(
        filtered
    ) < 0.95 * len(raw)
    representative_ids = {
        group for _, _, group in plain.find_similar_groups(filtered, 5, "0.8")
    }
    assert sorted(deduped) == sorted(
        {row for row in filtered if row[0] in representative_ids}
    )
    remaining = {
        doc_id: words
        for doc_id, words in plain.words_after_dedup(deduped, 20).items()
        if words
    }
    assert {
        doc_id: plain.split_words(text) for doc_id, text in trimmed
    } == remaining and set(trimmed) != set(deduped)
    sampled_word_count = sum(len(plain.split_words(text)) for _, text in mixed)
    assert sampled_word_count == pytest.approx(
        1.5 * sum(map(len, remaining.values())), abs=11
    )
    assert_round_trip(packed, mixed, 1024)


def test_pipeline_handles_empty_table(spark, tmp_path, monkeypatch):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run_and_capture_stages(spark, monkeypatch, tmp_path) == [[]] * 6
