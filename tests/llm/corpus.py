"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.llm.tasks import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ta ko mi ra su ne lo ka".split(),
    "bb": "sch ung ver ei ch ü ber st".split(),
    "cc": "да но ли ст ра ко ен ть".split(),
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "variant",
    "entry",
    "count",
    "node",
    "queue",
    "file",
    "_block",
    "_lane",
    "_label",
    "a.b",
)


def generate_words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(generate_words(rng, num_words, lang))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with up to three partitions from ``(doc_id, text[, lang[, source]])`` tuples."""
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def conflicting_columns_preserved(rows: list[dict]) -> bool:
    return all(row[name] == "theirs" for row in rows for name in CONFLICTING_COLUMNS)
