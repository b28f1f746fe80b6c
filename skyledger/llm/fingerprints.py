"""Compact fingerprints for estimating the Jaccard similarity of texts, using only built-in Spark functions.

They are one-permutation MinHash sketches (Li, Owen and Zhang, NIPS 2012), with empty bins filled by optimal
densification (Shrivastava, ICML 2017) and only the lowest bits of each bin stored (Li and König, WWW 2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import let, split_words

_WORD_BITS = 32


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of ``bins * bits`` bits from lowercased shingles of ``shingle_words`` words.

    A text with fewer words is treated as a single shingle, so NULL, empty and blank texts all have the
    same fingerprint. Fingerprints are comparable only if they were computed with the same settings.
    """

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bins < _WORD_BITS or self.bins.bit_count() != 1:
            raise ValueError(f"bins must be a power of two, at least {_WORD_BITS}")
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle_words < 1:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and a shingle needs at least one word"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text as a binary column."""
        hashes = let(
            split_words(F.lower(F.coalesce(text, F.lit("")))), self._sorted_hashes
        )
        return let(let(let(hashes, self._bin_minima), self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints, or return NULL if either is NULL.

        The estimate is corrected for chance collisions, where different minima have the same stored bits.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def read_word(fingerprint: Column, index: Column) -> Column:
            word = fingerprint.substr(
                index * (_WORD_BITS // 8) + 1, F.lit(_WORD_BITS // 8)
            )
            return F.conv(F.hex(word), 16, 10).cast("long")

        def add_differing_bins(acc: Column, xor_word: Column) -> Column:
            any_bit_set = xor_word
            for shift in range(1, self.bits):
                any_bit_set = any_bit_set.bitwiseOR(F.shiftright(xor_word, shift))
            return acc + F.bit_count(any_bit_set.bitwiseAND(low_bit_mask))

        def count_differing_bins(pair: Column) -> Column:
            xor_words = F.transform(
                self._places(),
                lambda i: read_word(pair[0], i).bitwiseXOR(read_word(pair[1], i)),
            )
            return F.aggregate(xor_words, F.lit(0), add_differing_bins)

        unbiased = 1 - let(F.array(left, right), count_differing_bins) / (
            self.bins * (1 - 0.5**self.bits)
        )
        return let(
            unbiased, lambda estimate: F.when(estimate < 0, 0.0).otherwise(estimate)
        )

    def _sorted_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        return F.sort_array(
            F.transform(
                starts,
                lambda start: F.xxhash64(F.slice(words, start, self.shingle_words)),
            )
        )

    def _bin_of(self, hash_value: Column) -> Column:
        return F.shiftrightunsigned(hash_value, 65 - self.bins.bit_length())

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each non-empty bin.

        The high bits select the bin, so in a sorted array the first hash of each bin is its minimum.
        """
        return F.filter(
            hashes,
            lambda value, i: ~self._bin_of(value).eqNullSafe(
                self._bin_of(F.get(hashes, i - 1))
            ),
        )

    def _densified(self, minima: Column) -> Column:
        """Return a value for every bin, filling each empty bin from the first non-empty one in its probe sequence.

        The copied value is rehashed with the bin index. Otherwise, chance collisions would be correlated across
        all bins filled from the same source.
        """

        def get_bin_value(bin_id: Column, filled: Column) -> Column:
            probes = F.transform(
                filled, lambda candidate_bin: F.xxhash64(bin_id, candidate_bin)
            )
            source_pos = let(
                probes, lambda ranks: F.array_position(ranks, F.array_min(ranks))
            )
            bin_min = F.get(minima, (F.array_position(filled, bin_id) - 1).cast("int"))
            return F.coalesce(
                bin_min, F.xxhash64(bin_id, F.get(minima, (source_pos - 1).cast("int")))
            )

        bins = F.sequence(F.lit(0), F.lit(self.bins - 1).cast("long"))
        filled_bins = F.transform(minima, lambda value: self._bin_of(value))
        return let(
            filled_bins,
            lambda filled: F.transform(
                bins, lambda bin_id: get_bin_value(bin_id, filled)
            ),
        )

    def _places(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins * self.bits // _WORD_BITS - 1))

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def append(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        def pack_hex_word(i: Column) -> Column:
            word = F.aggregate(
                F.slice(values, i * bins_per_word + 1, bins_per_word),
                F.lit(0).cast("long"),
                append,
            )
            return F.lpad(F.hex(word), _WORD_BITS // 4, "0")

        return F.unhex(F.concat_ws("", F.transform(self._places(), pack_hex_word)))


DEFAULT_MINHASH = MinHash()


def fingerprint_documents(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's ``text`` alone. No shuffle is required."""
    return docs.withColumn("fingerprint", minhash.fingerprint(F.col("text")))
