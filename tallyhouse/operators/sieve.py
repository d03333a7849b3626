"""Bloom filter that selects the few rows a join or window needs, so the rest of a large table avoids a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum filter size in 64-bit words. More keys raise the false positive rate but never exceed this limit.
WORDS = 1 << 19

# Offsets into a key's hash that determine which bits the key sets in its word.
_HASH_SHIFTS = (32, 40, 48)


def _hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _bit_positions(hash_expr: str) -> list[str]:
    return [f"int(shiftright({hash_expr}, {shift}) & 63)" for shift in _HASH_SHIFTS]


class Sieve:
    """A broadcast Bloom filter. It has false positives but no false negatives, so follow it with an exact check.

    ``keys`` are SQL expressions and must have the same types wherever the filter is used.
    """

    def __init__(self, hashes: DataFrame, keys: Sequence[str]):
        bitmask = " | ".join(
            f"shiftleft(1L, {position})" for position in _bit_positions("_hash")
        )
        words = hashes.groupBy(expr(f"_hash & {WORDS - 1} AS _word")).agg(
            expr(f"bit_or({bitmask}) AS _bits")
        )
        all_bits_set = " AND ".join(
            f"bit_get(_bits, {position}) = 1"
            for position in _bit_positions(_hash(keys))
        )
        self._words = broadcast(words)
        self._catches = expr(
            f"_word = ({_hash(keys)} & {WORDS - 1}) AND {all_bits_set}"
        )

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Sieve":
        """Build a filter from all keys in ``df``."""
        return cls(df.selectExpr(f"{_hash(keys)} AS _hash"), keys)

    @classmethod
    def of_frequent(cls, df: DataFrame, keys: Sequence[str], min_count: int) -> "Sieve":
        """Build a filter from keys with at least ``min_count`` rows. Only hashes are shuffled to count them."""
        counts = df.selectExpr(f"{_hash(keys)} AS _hash").groupBy("_hash").count()
        return cls(counts.filter(f"count >= {min_count}"), keys)

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return df.join(self._words, self._catches, "left_semi")

    def missed(self, df: DataFrame) -> DataFrame:
        """Return the complement of :meth:`caught`: rows whose key is definitely not in the filter."""
        return df.join(self._words, self._catches, "left_anti")
