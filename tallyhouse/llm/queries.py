"""Queries that run each corpus operator on a full table with production settings, given a session and a folder."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    crc32,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from tallyhouse.llm import mixing
from tallyhouse.llm.hmm import train_hmm
from tallyhouse.llm.jaccard import similar_groups
from tallyhouse.llm.language import fit_language_filters
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import fit_quality_rules
from tallyhouse.llm.resharding import Shards, stored_size
from tallyhouse.llm.substrings import remove_repeats
from tallyhouse.llm.top_k import quantise, top_k_by_inner_product
from tallyhouse.llm.wrappers import extract_main_text
from tallyhouse.operators.frames import repartition_if_small
from tallyhouse.sources.scratch import create_scratch_folder


def _read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return repartition_if_small(
        spark.read.parquet(f"{folder}/documents.parquet").select(
            "doc_id", "text", *columns
        ),
        "doc_id",
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of a document's id assigns it to ``fold``. Null ids belong to no fold."""
    return expr(f"crc32(binary(string(doc_id))) % {num_folds} <=> {fold}")


def standard_mixture(docs: DataFrame, keep_text: bool = True) -> mixing.Mixture:
    """Build a mixture at 150% of the corpus size, with source weights cycling 3, 1, 2 and at most two epochs each."""
    return mixing.mix_sources(
        docs, lambda _: cycle((3, 1, 2)), scale=1.5, max_epochs=2, keep_text=keep_text
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mixture takes from each document."""
    usage_df = standard_mixture(
        _read_documents(spark, folder, "source"), keep_text=False
    ).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates by linking documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return similar_groups(
        _read_documents(spark, folder), shingle_words=3, similarity=0.9
    )


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks_df = pack_documents(
        _read_documents(spark, folder, "source"), window=1024, end_id=0
    )
    checksummed_df = chunks_df.withColumn("ids_crc32", crc32("ids"))
    return checksummed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def hmm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a hidden Markov model trained with one of seven folds held out."""
    docs = _read_documents(spark, folder).withColumn("held_out", _is_held_out(7, 2))
    model = train_hmm(docs.filter("NOT held_out"))
    scores_df = model.score(docs).withColumn(
        "train_tokens", lit(model.train_tokens).cast("long")
    )
    return scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def top_k_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 inner-product neighbours of every 50th embedding, flooring components to multiples of 1/256."""
    embeddings_df = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors_df = embeddings_df.select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    return top_k_by_inner_product(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate spans of 20 or more words and return per-document word counts and a hash of the remaining words."""
    deduplicated_df = remove_repeats(_read_documents(spark, folder), min_words=20)
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, perplexity and quality filter result."""
    docs = _read_documents(spark, folder, "lang")
    return fit_quality_rules(docs).assess(docs).drop("text", "lang")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts_df = extract_main_text(
        repartition_if_small(spark.read.parquet(f"{folder}/pages.parquet"), "page_id")
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using filters fitted with one of three folds held out."""
    docs = _read_documents(spark, folder, "lang").withColumn(
        "held_out", _is_held_out(3, 1)
    )
    filters = fit_language_filters(docs.filter("NOT held_out"))
    return filters.identify(docs.drop("lang")).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def reshard(spark: SparkSession, folder: str) -> DataFrame:
    """Reshard the table into 40 shards of roughly equal byte size and return each document's shard and slot."""
    old_shards = Shards.of_table(spark, f"{folder}/documents.parquet")
    new_shards, _ = old_shards.reshard(
        40, f"{create_scratch_folder(spark, 'shards').path}/files"
    )
    return new_shards.read().select(
        "doc_id",
        stored_size().alias("size"),
        expr("crc32(binary(coalesce(text, ''))) AS text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
