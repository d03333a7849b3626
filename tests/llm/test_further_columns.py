"""Test that operators pass through columns of any name, and of any type that Spark can convert to Arrow."""

import random

import pytest

from tallyhouse.llm.hmm import train_hmm
from tallyhouse.llm.jaccard import without_near_duplicates
from tallyhouse.llm.language import fit_language_filters
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality import fit_quality_rules
from tallyhouse.llm.substrings import without_repeats
from tests.llm.corpus import documents, generate_text

EXTRA_COLUMNS = {
    "size": "map('k', array(doc_id, NULL))",
    "kept": "named_struct('at', timestamp'0001-01-01 00:00:00', 'local', timestamp_ntz'2021-03-14 02:30:00')",
    "first": "parse_json(concat('{\"n\": ', doc_id, '}'))",
    "repeats": "NULL",
    "taken": "make_dt_interval(1, int(doc_id))",
    "words": "CAST(doc_id AS decimal(38, 18))",
    "prefix": "X'00FF'",
}

OPERATORS = {
    "quality": lambda docs_df: fit_quality_rules(docs_df).filter(docs_df),
    "jaccard": without_near_duplicates,
    "substrings": without_repeats,
    "mixing": lambda docs_df: mix_sources(docs_df, {"web": 1}).documents(),
    "language": lambda docs_df: fit_language_filters(docs_df).identify(docs_df),
    "hmm": lambda docs_df: train_hmm(docs_df, iterations=1).score(docs_df),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_with_unusual_types(spark, name):
    rng = random.Random(1)
    base_df = documents(
        spark, [(doc_id, generate_text(rng, 60), "aa", "web") for doc_id in range(6)]
    )
    docs_df = base_df.selectExpr(
        "*", *(f"{expr} AS {column}" for column, expr in EXTRA_COLUMNS.items())
    )

    def collect_extra_columns(df) -> tuple:
        selected_df = df.select("doc_id", *EXTRA_COLUMNS)
        return selected_df.dtypes, sorted(
            selected_df.selectExpr(
                *(f"string({column})" for column in selected_df.columns)
            ).collect()
        )

    assert collect_extra_columns(OPERATORS[name](docs_df)) == collect_extra_columns(
        docs_df
    )
