"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the input columns. Every stage accepts nulls, empty tables, duplicate rows and extra columns;
see each stage's docstring for how they are handled, and the underlying operator for details.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.jaccard import without_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import fit_quality_rules
from tallyhouse.llm.queries import standard_mixture
from tallyhouse.llm.substrings import without_repeats
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import stage_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive or outside their language's perplexity range."""
    return fit_quality_rules(docs).filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with Jaccard similarity of at least 0.8 on 5-word shingles, keeping the lowest ID.

    Duplicate rows are reduced to one. Documents with no words never match another document and are retained.
    """
    return without_near_duplicates(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of at least 20 words, and drop documents left empty as a result.

    Null, empty and shorter texts are unchanged.
    """
    return _refresh_n_chars(without_repeats(docs, min_words=20))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target. Documents with no words are dropped."""
    return _refresh_n_chars(standard_mixture(docs).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1,024-token sequences and return their segments.

    Each sequence preserves the mixture's proportions.
    """
    return pack_documents(docs, window=1024)


STAGES = [
    ("filter_quality", filter_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("cut_repeated_passages", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""

    def run_stages() -> DataFrame:
        docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
        *upstream_stages, (_, final_stage_fn) = STAGES
        for _, stage_fn in upstream_stages:
            docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
        return final_stage_fn(spark, docs, sf_dir)

    return stage_result(spark, run_stages)


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, so that it matches the modified text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
