"""Score documents with a hidden Markov language model trained by Baum-Welch.

Text is tokenized into words, with A-Z lower-cased, followed by an end token. Hidden states emit symbols. Each
frequent token has its own symbol. Other tokens share one symbol per suffix bucket and are weighted within it by
their add-one smoothed frequencies. The model is therefore a distribution over the full vocabulary, regardless of
its size, with one unknown token per suffix bucket.

The vocabulary stays in a distributed table. Tasks hold the counts of a bounded number of frequent tokens in memory,
and the rest are looked up with a join, so every count is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.counting import frequency_cutoffs, iter_partial_counts
from tallyhouse.llm.documents import unwrap_rows, wrap_rows
from tallyhouse.llm.kernels.arrays import (
    lengths_to_bounds,
    distinct,
    find,
    from_binary,
    row_indices,
    concat_ranges,
    row_counts,
    row_sums,
    mix64,
    to_binary,
    to_lists,
)
from tallyhouse.llm.kernels.markov import HiddenMarkov
from tallyhouse.llm.kernels.text import Words
from tallyhouse.llm.model_files import load_model, save_model
from tallyhouse.llm.tasks import (
    Columns,
    batch_by_weight,
    map_partitions,
    map_slices,
    slice_batch,
    step,
    workspace,
)
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import stage

# A token is a word hash whose value modulo this number is the bucket of the word's last two bytes.
NUM_SUFFIX_BUCKETS = 1024
END_TOKEN = 0

# Each state's emissions are smoothed with this many pseudo-counts from the corpus-wide distribution.
PRIOR_TOKENS = 500

SCORING_BYTES = 24 << 20


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, fold_case=True)
    data = words.texts.bytes
    suffixes = data[words.ends - 1] + 256 * data[
        np.maximum(words.ends - 2, words.starts)
    ].astype(np.uint16)
    tokens = words.hashes & ~np.uint64(NUM_SUFFIX_BUCKETS - 1) | mix64(
        suffixes
    ) & np.uint64(NUM_SUFFIX_BUCKETS - 1)
    return np.insert(
        tokens.view(np.int64), words.bounds[1:], END_TOKEN
    ), lengths_to_bounds(words.counts + 1)


@dataclass(frozen=True)
class _FrequentTokens:
    """Sorted frequent ``tokens`` and their ``counts``.

    ``own_symbols`` holds the sorted tokens with a dedicated symbol, and ``mass`` each symbol's add-one smoothed count.
    """

    tokens: np.ndarray
    counts: np.ndarray
    own_symbols: np.ndarray
    mass: np.ndarray

    def symbols(self, tokens: np.ndarray) -> np.ndarray:
        indices = find(self.own_symbols, tokens)
        return np.where(
            indices < 0, tokens % NUM_SUFFIX_BUCKETS, NUM_SUFFIX_BUCKETS + indices
        ).astype("<u2")


@dataclass(frozen=True)
class HmmLanguageModel:
    """A trained HMM language model. ``counts`` is the ``(token, occurrences)`` table of all training tokens."""

    markov: HiddenMarkov
    frequent: _FrequentTokens
    counts: DataFrame
    train_tokens: int
    vocabulary_size: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to each row, and drop ``text``.

        ``score`` is the exact base-10 log probability of the full text, regardless of length. ``base_score`` is the
        log probability under an add-one smoothed unigram model. ``n_known`` counts the tokens seen in training.

        Null text is treated as empty and has only the end token. Rows are scored independently, so IDs may be null
        or duplicated. Empty input gives empty output. Other columns pass through unless an output column has the
        same name.
        """
        partial = _score_frequent(wrap_rows(docs), self.markov, self.frequent)
        joined = partial.join(_rare_counts(partial, self.counts), "entry", "left")
        log_counts = col("log_counts") + zeroifnull("rare_log_counts")
        scores = {
            "text": lit(None),
            "n_known": col("n_tokens") - col("n_rare") + zeroifnull("rare_known"),
            "base_score": log_counts
            - col("n_tokens")
            * math.log10(self.train_tokens + self.vocabulary_size + 1),
            "score": log_counts + col("log_per_count"),
        }
        return unwrap_rows(
            joined.withColumns(scores), "n_tokens", "n_known", "base_score", "score"
        ).drop("text")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new directory. The vocabulary is written as Parquet, so it outlives the application."""
        self.counts.write.parquet(f"{folder}/vocabulary")
        settings = {
            "train_tokens": self.train_tokens,
            "vocabulary_size": self.vocabulary_size,
        }
        save_model(
            spark,
            folder,
            "hidden Markov model",
            settings,
            **vars(self.markov),
            **vars(self.frequent),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "HmmLanguageModel":
        settings, arrays = load_model(spark, folder, "hidden Markov model")
        markov = HiddenMarkov(*map(arrays.pop, ("initial", "transitions", "emissions")))
        return cls(
            markov,
            _FrequentTokens(**arrays),
            spark.read.parquet(f"{folder}/vocabulary"),
            **settings,
        )


def train_hmm(
    docs: DataFrame,
    num_states: int = 8,
    iterations: int = 5,
    own_symbols: int = 4096,
    max_frequent: int = 500_000,
    segment_length: int = 256,
    seed: int = 0,
) -> HmmLanguageModel:
    """Train on every token of ``docs``. Each iteration computes expected counts per partition and sums them in Spark.

    Training restarts the chain every ``segment_length`` tokens to bound task memory; scoring never restarts it.
    ``max_frequent`` limits the number of counts sent to each task and does not affect scores. Empty input gives
    a uniform distribution over symbols.
    """
    if not own_symbols <= min(max_frequent, 2**16 - NUM_SUFFIX_BUCKETS):
        raise ValueError(
            f"own_symbols must not exceed max_frequent or {2**16 - NUM_SUFFIX_BUCKETS}."
        )
    texts = docs.select(col("text").cast("string"))
    counts = _count_tokens(texts)
    total_tokens, vocabulary_size = counts.agg(
        zeroifnull(F.sum("occurrences")), count("*")
    ).first()
    frequent = _frequent_tokens(counts, own_symbols, max_frequent)
    background = frequent.mass / frequent.mass.sum()

    def encode_segments(batch: pa.RecordBatch) -> Columns:
        tokens, bounds = _tokenize(batch["text"])
        tokens, inverse = distinct(tokens)
        segment_counts = (np.diff(bounds) - 1) // segment_length + 1
        starts = bounds[row_indices(segment_counts)] + segment_length * concat_ranges(
            0, segment_counts
        )
        return [
            to_binary(
                frequent.symbols(tokens)[inverse], np.append(starts, len(inverse))
            )
        ]

    markov = _initial_model(num_states, background, seed)
    with workspace(docs.sparkSession):
        segments = stage(map_slices(texts, encode_segments, "symbols binary"))
        for _ in range(iterations):
            markov = _maximisation_step(_expected_counts(segments, markov), background)
    return HmmLanguageModel(markov, frequent, counts, total_tokens, vocabulary_size)


@step
def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, *counts in iter_partial_counts(
            (None, _tokenize(chunk["text"])[0])
            for batch in batches
            for chunk in slice_batch(batch)
        ):
            yield counts

    partial_counts = map_partitions(
        texts, count_partition, "token long, occurrences long"
    )
    return partial_counts.groupBy("token").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _frequent_tokens(
    counts: DataFrame, own_symbols: int, max_frequent: int
) -> _FrequentTokens:
    symbol_cutoff, frequent_cutoff = frequency_cutoffs(
        counts, own_symbols, max_frequent
    )
    frequent = (
        counts.filter(col("occurrences") > frequent_cutoff).toArrow().sort_by("token")
    )
    tokens, occurrences = (column.to_numpy() for column in frequent.columns)
    by_suffix = counts.filter(col("occurrences") <= symbol_cutoff).groupBy(
        pmod("token", lit(NUM_SUFFIX_BUCKETS))
    )
    suffix_mass = np.ones(NUM_SUFFIX_BUCKETS)
    for bucket, mass in by_suffix.agg(F.sum(col("occurrences") + 1)).collect():
        suffix_mass[bucket] += mass
    has_own_symbol = occurrences > symbol_cutoff
    return _FrequentTokens(
        tokens,
        occurrences,
        tokens[has_own_symbol],
        np.concatenate((suffix_mass, occurrences[has_own_symbol] + 1)),
    )


def _normalise(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _initial_model(num_states: int, background: np.ndarray, seed: int) -> HiddenMarkov:
    """Initialise random emissions and sticky transitions, so each state quickly specialises in one kind of text."""
    emission_noise = np.random.default_rng(seed).exponential(
        size=(num_states, len(background))
    )
    transitions = 0.98 * np.eye(num_states) + 0.02 / num_states
    return HiddenMarkov(
        np.full(num_states, 1 / num_states),
        transitions,
        _normalise(background * emission_noise),
    )


def _expected_counts(segments: DataFrame, markov: HiddenMarkov) -> np.ndarray:
    num_states, num_symbols = markov.emissions.shape
    shape = (num_states, 1 + num_states + num_symbols)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(shape)
        for batch in batches:
            for chunk in slice_batch(batch, "symbols"):
                observations, bounds = from_binary(chunk["symbols"], "<u2")
                counts += markov.expected_counts(
                    observations, bounds[:-1], np.diff(bounds)
                )
        events = np.flatnonzero(counts.any(axis=0))
        yield events, *counts[:, events]

    state_cols = [f"state_{state}" for state in range(num_states)]
    partial_counts = map_partitions(
        segments,
        count_partition,
        ", ".join(["event int", *(f"{name} double" for name in state_cols)]),
    )
    events, *sums = (
        column.to_numpy()
        for column in partial_counts.groupBy("event").sum(*state_cols).toArrow().columns
    )
    totals = np.zeros(shape)
    totals[:, events] = sums
    return totals


def _maximisation_step(counts: np.ndarray, background: np.ndarray) -> HiddenMarkov:
    initial_counts, transition_counts, emission_counts = np.split(
        counts, [1, 1 + len(counts)], axis=1
    )
    emissions = _normalise(emission_counts + PRIOR_TOKENS * background)
    return HiddenMarkov(
        _normalise(initial_counts[:, 0] + 1),
        _normalise(transition_counts + 1),
        emissions,
    )


@step
def _score_frequent(
    rows: DataFrame, markov: HiddenMarkov, frequent: _FrequentTokens
) -> DataFrame:
    """Compute the partial scores that do not require a join with the vocabulary table.

    A text's log probability is ``log_per_count`` plus the sum of the logs of its tokens' add-one counts.
    """

    def summarise(texts: pa.Array) -> tuple[np.ndarray, ...]:
        tokens, bounds = _tokenize(texts)
        unique_tokens, inverse = distinct(tokens)
        symbols = frequent.symbols(unique_tokens)
        frequent_idx = find(frequent.tokens, unique_tokens)
        log_counts = np.zeros(len(unique_tokens))
        log_counts[frequent_idx >= 0] = np.log10(
            frequent.counts[frequent_idx[frequent_idx >= 0]] + 1
        )
        sums = (
            row_sums(logs[inverse], bounds)
            for logs in (log_counts, np.log10(frequent.mass[symbols]))
        )
        is_rare = (frequent_idx < 0)[inverse]
        return (
            symbols[inverse],
            np.diff(bounds),
            *sums,
            tokens[is_rare],
            row_counts(is_rare, bounds),
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The forward algorithm takes one step per token of the longest text, so batch many texts to amortise the cost.
        for batch_group in batch_by_weight(
            batches, lambda batch: batch.nbytes, SCORING_BYTES
        ):
            summaries = [
                summarise(chunk["text"])
                for batch in batch_group
                for chunk in slice_batch(batch)
            ]
            symbols, lengths, log_counts, log_mass, rare_tokens, n_rare = map(
                np.concatenate, zip(*summaries)
            )
            log_likelihoods = markov.log10_likelihoods(
                symbols, lengths_to_bounds(lengths)[:-1], lengths
            )
            input_rows = pa.concat_arrays([batch["row"] for batch in batch_group])
            yield input_rows, lengths, log_counts, log_likelihoods - log_mass, n_rare, to_lists(
                rare_tokens, lengths_to_bounds(n_rare)
            )

    score_schema = "n_tokens long, log_counts double, log_per_count double, n_rare long, rare array<long>"
    scored = map_partitions(
        rows,
        score_partition,
        StructType([rows.schema["row"], *StructType.fromDDL(score_schema)]),
    )
    return scored.withColumn("entry", monotonically_increasing_id())


@step
def _rare_counts(partial: DataFrame, counts: DataFrame) -> DataFrame:
    known_tokens = lookup(
        partial.selectExpr("entry", "explode(rare) AS token"),
        counts,
        ["token"],
        "inner",
        ["entry"],
    )
    agg_exprs = expr("count(*) AS rare_known"), expr(
        "sum(log10(occurrences + 1)) AS rare_log_counts"
    )
    return known_tokens.groupBy("entry").agg(*agg_exprs)
