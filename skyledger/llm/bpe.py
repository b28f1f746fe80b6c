"""Byte-level byte-pair encoding (BPE) and decoding, run as queries in a per-task in-memory DuckDB database.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training data loaders
memory-map. Neither encoding nor decoding requires a shuffle.
"""

import base64
import os
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    binary_array,
    byte_view,
    differs_from_previous,
    enumerate_runs,
    counts_to_offsets,
    text_slices,
)
from skyledger.llm.frames import text_or_empty

# Pre-tokenization pattern of the public 50k vocabularies. It splits text into words, and merges never cross them.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_ID = np.dtype("<u4")

# Each iteration merges the leftmost lowest-ranked pair in every unfinished word: the pair's right row absorbs
# the left one. A pair's rank is the id of the merged token. Positions are byte offsets into the concatenated
# words. The rank and positions are packed into one integer, 21 bits each, so a single min() selects the pair.
MERGE_WORDS_SQL = """
WITH RECURSIVE state(word, start, stop, token, next_token, finished) AS (
    SELECT word, start, start + 1, token, next_token, false FROM single_bytes
    UNION ALL (
        WITH least_pairs AS (
            SELECT word, min((m.token::BIGINT << 42) | (start::BIGINT << 21) | stop) AS pair
            FROM state s JOIN merges m ON m.left_token = s.token AND m.right_token = s.next_token
            WHERE NOT finished
            GROUP BY word
        ),
        best AS (
            SELECT word, (pair >> 42)::INT AS token, ((pair >> 21) & ((1 << 21) - 1))::INT AS start,
                   (pair & ((1 << 21) - 1))::INT AS middle
            FROM least_pairs
        )
        SELECT s.word, if(s.start = best.middle, best.start, s.start), s.stop,
               if(s.start = best.middle, best.token, s.token),
               if(s.stop = best.start, best.token, s.next_token),
               best.word IS NULL
        FROM state s LEFT JOIN best ON best.word = s.word
        WHERE NOT finished AND s.start IS DISTINCT FROM best.start
    )
)
SELECT start, token FROM state WHERE finished ORDER BY start
"""

JOIN_TOKENS_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY place)) AS bytes, count(*) - count(hex) AS unknown
FROM ids LEFT JOIN tokens USING (token)
GROUP BY text
"""

# An n-byte word takes n iterations over n rows, so words longer than this are merged in overlapping windows.
_WINDOW_BYTES, _WINDOW_STEP = 256, 192
# tiktoken's runtime can be quadratic in word length, and its regex engine fails on very long words.
_COMPILED_BYTES = 1 << 12
_QUERY_BYTES = 1 << 18
_PACKED_LIMIT = 1 << 21


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from each token's bytes to its rank, which is also its id."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if max(self.ranks.values()) >= _PACKED_LIMIT:
            raise ValueError(f"ranks must be below {_PACKED_LIMIT}")

    @classmethod
    def load(
        cls, filename: str = "byte_bpe_50k.tiktoken", directory: str | None = None
    ) -> "Vocabulary":
        """Load a vocabulary file with one base64-encoded token and its rank per line.

        ``directory`` defaults to ``$TOKENIZER_DIR`` and does not need to be on shared storage.
        """
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line)
            }
        )

    def merge_table(self) -> pa.Table:
        """Return a table of all token pairs whose concatenation is also a token."""
        ranks = self.ranks
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        return pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["left_token", "right_token", "token"],
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. No special tokens are used, and NULL text is treated as empty."""
    encoded_df = docs.withColumn(
        "token_ids", _apply_encoder_udf(_Encoder, vocabulary, lambda ids: ids, "binary")
    )
    return encoded_df.withColumn("n_tokens", _n_tokens(F.length("token_ids")))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the same ``n_tokens`` column as ``encode``, but faster. Use this when token ids are not needed."""
    return docs.withColumn(
        "n_tokens",
        _n_tokens(
            _apply_encoder_udf(_CompiledEncoder, vocabulary, pc.binary_length, "int")
        ),
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. NULL yields empty bytes; unknown ids raise an error."""
    ranks = vocabulary.ranks
    tokens = pa.table(
        {
            "token": pa.array(ranks.values(), pa.uint32()),
            "hex": [token.hex() for token in ranks],
        }
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _database(tokens=tokens) as database:
            for batch in batches:
                yield _map_slices(
                    partial(_decode_packed_ids, database),
                    batch,
                    _QUERY_BYTES * TOKEN_ID.itemsize,
                )

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode_batches, "binary")("token_ids")
    )


def _n_tokens(n_bytes: Column) -> Column:
    return (n_bytes / TOKEN_ID.itemsize).cast("long")


def _apply_encoder_udf(
    encoder_cls: type["_Encoder"],
    vocabulary: Vocabulary,
    postprocess: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Encode the ``text`` column with one encoder per task and apply ``postprocess`` to the packed ids."""
    merges = vocabulary.merge_table()

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _database(merges=merges) as database:
            encoder = encoder_cls(vocabulary, database)
            for batch in batches:
                yield postprocess(
                    _map_slices(encoder.encode, batch, encoder.split_bytes)
                )

    return F.arrow_udf(encode_batches, return_type)(text_or_empty().cast("binary"))


def _database(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """Load the tables into a private in-memory database, single-threaded because the task has one core."""
    database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    for name, table in tables.items():
        database.from_arrow(table).create(name)
    return database


def _decode_packed_ids(
    database: duckdb.DuckDBPyConnection, packed: pa.Array
) -> pa.Array:
    data, offsets = byte_view(packed)
    rows, pos = enumerate_runs(np.diff(offsets) // TOKEN_ID.itemsize)
    database.register(
        "ids",
        pa.table(
            {
                "text": np.int32(rows),
                "place": np.int32(pos),
                "token": data.view(TOKEN_ID),
            }
        ),
    )
    texts = [b""] * len(packed)
    for row, content, n_unknown in database.execute(JOIN_TOKENS_SQL).fetchall():
        if n_unknown:
            raise ValueError(
                f"{n_unknown} token ids of a text are not in the vocabulary"
            )
        texts[row] = content
    return pa.array(texts, pa.binary())


def _encode_distinct(
    parts: pa.Array, bounds: np.ndarray, encode_parts: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct part once, then concatenate the ids of the parts between consecutive bounds."""
    dict_array = parts.dictionary_encode()
    data, offsets = byte_view(
        encode_parts(dict_array.dictionary).take(dict_array.indices)
    )
    return binary_array(data, offsets[bounds])


def _map_slices(
    work: Callable[[pa.Array], pa.Array], values: pa.Array, limit: int
) -> pa.Array:
    return pa.chunked_array(
        list(map(work, text_slices(values, limit))), pa.binary()
    ).combine_chunks()


class _Encoder:
    """BPE encoder that splits texts into words and merges each distinct word in DuckDB."""

    # Large slices hold fewer distinct words per byte, but take about ten times their size in working memory.
    split_bytes, query_bytes = 1 << 24, _QUERY_BYTES

    def __init__(
        self, vocabulary: Vocabulary, database: duckdb.DuckDBPyConnection
    ) -> None:
        self._tokens = pa.array(vocabulary.ranks.keys(), pa.binary())
        self._ids = pa.array(
            [
                rank.to_bytes(TOKEN_ID.itemsize, "little")
                for rank in vocabulary.ranks.values()
            ]
        )
        self._lengths = {rank: len(token) for token, rank in vocabulary.ranks.items()}
        self._byte_tokens = np.array(
            [vocabulary.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._database = database

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids.

        A space next to a visible ASCII character always starts a word, so texts are split there first and
        the regex only needs to run on the resulting segments.
        """
        data, offsets = byte_view(texts)
        is_visible = data - np.uint8(ord("!")) <= ord("~") - ord("!")
        is_visible[offsets[offsets < len(data)]] = False
        splits = (
            np.flatnonzero(
                (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
            )
            + 1
        )
        splits = np.insert(splits, np.searchsorted(splits, offsets), offsets)
        return _encode_distinct(
            binary_array(data, splits),
            np.searchsorted(splits, offsets),
            self._encode_stretches,
        )

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        def pretokenize(segment: pa.Scalar) -> list[bytes]:
            words = self._pattern.findall(
                segment.as_py().decode(errors="surrogateescape"), concurrent=False
            )
            return [word.encode(errors="surrogateescape") for word in words]

        words = pa.concat_arrays(
            [pa.array([], pa.list_(pa.binary()))]
            + [
                pa.array(map(pretokenize, chunk), pa.list_(pa.binary()))
                for chunk in text_slices(segments)
            ]
        )
        encode_words = partial(_map_slices, self._encode_words, limit=self.query_bytes)
        return _encode_distinct(words.values, words.offsets.to_numpy(), encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, skipping the merge step for those already in the vocabulary."""
        ids = self._ids.take(pc.index_in(words, self._tokens))
        is_short = pc.and_(
            ids.is_null(), pc.less_equal(pc.binary_length(words), _WINDOW_BYTES)
        )
        ids = pc.replace_with_mask(ids, is_short, self._merge(words.filter(is_short)))
        long_word_ids = [
            self._merge_long(word) for word in words.filter(ids.is_null()).to_pylist()
        ]
        return pc.replace_with_mask(
            ids, ids.is_null(), pa.array(long_word_ids, pa.binary())
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        data, offsets = byte_view(words)
        if len(data) >= _PACKED_LIMIT:
            raise ValueError(f"cannot merge {len(data)} bytes in one query")
        word_idx = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        tokens = self._byte_tokens[data]
        next_tokens = pa.array(
            np.roll(tokens, -1), mask=np.roll(differs_from_previous(word_idx), -1)
        )
        cols = {
            "word": word_idx,
            "start": np.arange(len(data), dtype=np.int32),
            "token": tokens,
            "next_token": next_tokens,
        }
        merged = (
            self._database.register("single_bytes", pa.table(cols))
            .execute(MERGE_WORDS_SQL)
            .fetchnumpy()
        )
        bounds = np.searchsorted(merged["start"], offsets) * TOKEN_ID.itemsize
        return binary_array(merged["token"].astype(TOKEN_ID), bounds)

    def _merge_long(self, word: bytes) -> bytes:
        """Encode a long word in overlapping windows, splicing them at a token they share at the same offset.

        The result is exact: a token sequence is a word's encoding if and only if every adjacent pair is the
        encoding of its own bytes, and every adjacent pair here comes from a single window. If two windows share
        no token (e.g. in a run of one repeated character), the later one restarts from progressively earlier tokens.
        """
        starts = range(0, len(word) - _WINDOW_BYTES + _WINDOW_STEP, _WINDOW_STEP)
        windows = list({word[start : start + _WINDOW_BYTES] for start in starts})
        cache = dict(
            zip(
                windows,
                _map_slices(
                    self._merge, pa.array(windows), self.query_bytes
                ).to_pylist(),
            )
        )

        def encode_with_offsets(start: int, stop: int) -> list[tuple[int, int]]:
            if (window := word[start:stop]) not in cache:
                cache[window] = self._merge(pa.array([window]))[0].as_py()
            ids = np.frombuffer(cache[window], TOKEN_ID).tolist()
            return list(
                zip(
                    (
                        start
                        + counts_to_offsets([self._lengths[token] for token in ids])
                    ).tolist(),
                    ids,
                )
            )

        tokens = encode_with_offsets(0, _WINDOW_BYTES)
        for start in starts[1:]:
            stop, lookback = start + _WINDOW_BYTES, 2
            tail = encode_with_offsets(start, stop)
            while start and not (
                common := set(tail).intersection(tokens[start - stop :])
            ):
                lookback *= 2
                start = tokens[max(len(tokens) - lookback, 0)][0]
                tail = encode_with_offsets(start, stop)
            splice_offset = min(common)[0] if start else 0
            while tokens and tokens[-1][0] >= splice_offset:
                tokens.pop()
            tokens += (token for token in tail if token[0] >= splice_offset)
        return np.array([token for _, token in tokens], TOKEN_ID).tobytes()


class _CompiledEncoder(_Encoder):
    """tiktoken-backed encoder. Falls back to DuckDB for invalid UTF-8 and long segments that tiktoken may fail on."""

    split_bytes, query_bytes = 1 << 21, 1 << 15

    def __init__(
        self, vocabulary: Vocabulary, database: duckdb.DuckDBPyConnection
    ) -> None:
        super().__init__(vocabulary, database)
        encoding = tiktoken.Encoding(
            "",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )
        self._ids_of = encoding.encode_ordinary

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        def try_encode(segment: bytes) -> bytes | None:
            text = segment.decode(errors="replace")
            if len(segment) > _COMPILED_BYTES or "\N{REPLACEMENT CHARACTER}" in text:
                return None
            ids = self._ids_of(text)
            return struct.pack(f"<{len(ids)}I", *ids)

        encoded = pa.array(
            map(try_encode, segments.to_pylist()), pa.binary(), size=len(segments)
        )
        if not encoded.null_count:
            return encoded
        needs_fallback = encoded.is_null()
        return pc.replace_with_mask(
            encoded,
            needs_fallback,
            super()._encode_stretches(segments.filter(needs_fallback)),
        )
