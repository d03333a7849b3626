"""Identify languages with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are stored slot by
slot, one bit per language, so AND-ing the slots of an n-gram gives the mask of all languages that contain it.
A text is assigned the language with the highest hit rate after correcting for false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.llm.counting import count_byte_ngrams, label_totals, with_label_values
from tallyhouse.llm.documents import unwrap_rows, wrap_rows
from tallyhouse.llm.kernels.arrays import distinct, row_indices, mix64
from tallyhouse.llm.kernels.text import byte_ngrams
from tallyhouse.llm.model_files import load_model, save_model
from tallyhouse.llm.tasks import Columns, map_partitions, map_slices, workspace

UNDETERMINED = "und"

# The filters are sent to every task, so the requested slot count is reduced if they would exceed this size.
MAX_FILTER_BYTES = 64 << 20

_HASH_FUNCTIONS = 3
_BITS_OF_MASK = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _hash_slots(ngrams: np.ndarray, slots: int) -> np.ndarray:
    """Compute slot indices by double hashing, with one row per hash function."""
    hashes = mix64(ngrams)
    hash_idx = np.arange(_HASH_FUNCTIONS, dtype=np.uint64)[:, None]
    return ((hashes + hash_idx * (hashes >> 32 | 1)) % np.uint64(slots)).astype(
        np.int64
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit ``i % 8`` of ``masks[i // 8, slot]`` holds that slot for ``languages[i]``."""

    languages: list[str]
    masks: np.ndarray
    order: int

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        set_bits = np.concatenate(
            [np.bincount(plane, minlength=256) @ _BITS_OF_MASK for plane in self.masks]
        )
        return (
            set_bits[: len(self.languages)] / self.masks.shape[1]
        ) ** _HASH_FUNCTIONS

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the estimated fraction of the full text's n-grams found in that language.

        Only the text is used, so ids may be null or duplicated. A text that is null or has no letters gets ``und``
        with score 0, as does every text if the model is empty. Ties go to the language with more training text.
        Empty input gives empty output. Existing ``lang_pred`` and ``score`` columns are replaced, and all other
        columns are passed through.
        """
        fp_rates = self.false_positive_rates()
        labels = np.array([*self.languages, UNDETERMINED], object)

        def predict_batch(batch: pa.RecordBatch) -> Columns:
            # The last column is UNDETERMINED, which argmax selects only if the model has no languages.
            scores = np.zeros((len(batch), len(labels)))
            scores[:, :-1] = np.clip(
                (self._hit_rates(batch["text"]) - fp_rates)
                / np.maximum(1 - fp_rates, 1e-9),
                0,
                1,
            )
            best_idx = np.where(
                batch["has_letter"].to_numpy(zero_copy_only=False),
                scores.argmax(axis=1),
                -1,
            )
            return labels[best_idx], scores[np.arange(len(batch)), best_idx]

        wrapped = wrap_rows(
            docs, expr(r"coalesce(string(text) RLIKE r'\p{L}', false) AS has_letter")
        )
        predictions = map_slices(
            wrapped,
            predict_batch,
            "lang_pred string, score double",
            keep=["row", "text"],
        )
        return unwrap_rows(predictions, "lang_pred", "score")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the filters to a new directory."""
        settings = {"languages": self.languages, "order": self.order}
        save_model(spark, path, "language filters", settings, masks=self.masks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageFilters":
        settings, arrays = load_model(spark, path, "language filters")
        return cls(**settings, **arrays)

    def _hit_rates(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's n-grams that match each language's filter."""
        ngrams, bounds = byte_ngrams(texts, self.order)
        ngrams, inverse = distinct(ngrams)
        slots = _hash_slots(ngrams, self.masks.shape[1])
        lengths = np.diff(bounds)
        bin_offsets = row_indices(lengths) * 256
        hits = []
        for plane in self.masks:
            masks = np.bitwise_and.reduce(plane[slots], axis=0)
            histogram = np.bincount(
                bin_offsets + masks[inverse], minlength=256 * len(texts)
            ).reshape(-1, 256)
            hits.append(histogram @ _BITS_OF_MASK)
        return np.hstack(hits)[:, : len(self.languages)] / lengths[:, None]


def fit_language_filters(
    docs: DataFrame, order: int = 4, slots: int = 1 << 22, min_ratio: float = 0.25
) -> LanguageFilters:
    """Fit the filters on the full text of every row with non-null ``text`` and ``lang``.

    In a large corpus, documents in each language contain text from the others. An n-gram is therefore added to a
    language's filter only if its relative frequency there is at least ``min_ratio`` times its highest in any language.
    """
    labelled = docs.selectExpr("string(lang) AS lang", "string(text) AS text").dropna()
    with workspace(docs.sparkSession):
        counts = count_byte_ngrams(labelled, order)
        totals = label_totals(counts, "lang", "occurrences")
        languages = sorted(totals, key=totals.get, reverse=True)
        num_planes = max(-(-len(languages) // 8), 1)
        slots = max(min(slots, MAX_FILTER_BYTES // num_planes) // 8, 1) * 8
        language_stats = [
            (lang, language_id, totals[lang])
            for language_id, lang in enumerate(languages)
        ]
        rates = with_label_values(
            counts, "lang", language_stats, "number long, total long"
        ).selectExpr(
            "*",
            "occurrences / total AS rate",
            "max(occurrences / total) OVER (PARTITION BY ngram) AS top",
        )
        members = rates.filter(col("rate") >= min_ratio * col("top")).select(
            "ngram", "number"
        )
        return LanguageFilters(
            languages, _build_bloom_filters(members, num_planes, slots), order
        )


def _build_bloom_filters(members: DataFrame, num_planes: int, slots: int) -> np.ndarray:
    """Set the filter bits for each ``(ngram, number)`` row. Spark ORs them into 64-bit words before collecting."""

    def compute_bit_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            plane, bit = np.divmod(batch["number"].to_numpy(), 8)
            yield [
                (
                    (plane * slots + _hash_slots(batch["ngram"].to_numpy(), slots)) * 8
                    + bit
                ).ravel()
            ]

    by_word = map_partitions(members, compute_bit_positions, "bit long").groupBy(
        expr("bit DIV 64 AS word")
    )
    nonzero_words = by_word.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    ).toArrow()
    words = np.zeros(num_planes * slots // 8, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8).reshape(num_planes, slots)
