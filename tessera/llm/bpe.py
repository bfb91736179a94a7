"""Byte-level BPE encoding and decoding.

A piece of text is encoded by walking over the longest vocabulary entries that
start at each byte and stepping back wherever two neighbouring tokens could not
have come out of the merges side by side.  Every prefix has exactly one valid
encoding, so a byte offset that fails once never needs another visit and the
work stays linear in the length of the piece.  Whether two tokens may stand next
to each other is decided by the merges themselves and remembered.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are cut into pieces before the merges.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries a worker remembers per lookup table before it starts afresh.
MEMO_ENTRIES = 200_000


class Codec:
    """Encoder and decoder for one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = [len(self.tokens.get(rank, b"")) for rank in range(max(self.tokens, default=-1) + 1)]
        self.split = regex.compile(pattern).findall
        self._starts = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self._starts.add_word(token.decode("latin-1"), rank)
        self._starts.make_automaton()
        self._adjacent: dict[tuple[int, int], bool] = {}
        self._shorter: dict[int, int] = {}
        self._packed: dict[str, bytes] = {}

    def merged(self, data: bytes) -> list[int]:
        """The merges applied one by one: quadratic, for pairs of tokens."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [(self.ranks.get(a + b, len(self.ranks) * 2), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, at = min(ranked)
            if rank == len(self.ranks) * 2:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def adjacent(self, left: int, right: int) -> bool:
        """Whether the merges of the joined bytes give back these two tokens."""
        known = self._adjacent.get((left, right))
        if known is None:
            if len(self._adjacent) >= MEMO_ENTRIES:
                self._adjacent.clear()
            known = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
            self._adjacent[left, right] = known
        return known

    def shorter(self, token: int) -> int:
        """The next shorter token that starts with the same bytes, or -1."""
        known = self._shorter.get(token)
        if known is None:
            data = self.tokens[token]
            known = next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), -1)
            self._shorter[token] = known
        return known

    def encode_piece(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        sizes, adjacent, length = self.sizes, self._adjacent.get, len(data)
        longest = [-1] * (length + 1)
        for last, token in self._starts.iter(data.decode("latin-1")):
            longest[last + 1 - sizes[token]] = token  # ends only grow, so the longest stays
        dead = bytearray(length + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < length:
            end = at + sizes[token]
            if not dead[end] and (not out or adjacent((out[-1], token)) or self.adjacent(out[-1], token)):
                out.append(token)
                at = end
                token = longest[at]
                continue
            token = self.shorter(token)
            if token < 0:  # no token fits here: the previous one has to give way
                dead[at] = 1
                token = out.pop()
                at -= sizes[token]
        return out

    def encode_packed(self, text: str) -> bytes:
        """Token ids of a text as consecutive 32-bit integers."""
        known, pieces = self._packed, self.split(text)
        try:
            return b"".join([known[piece] for piece in pieces])
        except KeyError:
            pass
        out = []
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = np.array(self.encode_piece(piece.encode()), dtype=np.int32).tobytes()
                if len(piece) <= 48:
                    if len(known) >= MEMO_ENTRIES:
                        known.clear()
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), dtype=np.int32).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Ranks from a file of lines with a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes) -> Codec:
    return Codec(read_ranks(vocabulary))


@lru_cache(maxsize=2)
def _tokens(vocabulary: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(vocabulary).items()}


def _vocabulary(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encoder(path: str | None = None):
    """Column function from text to token ids; null counts as an empty text.

    ``path`` names a rank file; by default the 50k file in ``TOKENIZER_DIR``.
    The file is read once here and travels with the function, so workers need
    no access to it.
    """
    vocabulary = _vocabulary(path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        packed = _codec(vocabulary).encode_packed
        ids, offsets = bytearray(), np.zeros(len(texts) + 1, dtype=np.int32)
        for i, text in enumerate(texts, 1):  # only one text is a Python string at a time
            ids += packed(text.as_py() or "")
            offsets[i] = len(ids) // 4
        return pa.ListArray.from_arrays(offsets, pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(ids)]))

    return encode.asNondeterministic()


def decoder(path: str | None = None):
    """Column function from token ids back to the bytes they stand for."""
    vocabulary = _vocabulary(path)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token = _tokens(vocabulary).__getitem__
        flat = ids.flatten().to_numpy()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
        # One text at a time: as Python numbers, the ids of a whole batch would take hundreds of megabytes.
        return pa.array([b"".join(map(token, flat[start:end].tolist())) for start, end in zip([0, *ends[:-1]], ends)], pa.binary())

    return decode.asNondeterministic()


def tokenize(docs: DataFrame, path: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text in column ``ids``.

    Null and empty texts get an empty list.  All other columns pass through; a
    column already named ``ids`` is replaced.
    """
    return docs.withColumn(ids, encoder(path)(F.col(text)))


def token_round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the bytes decoded from them.

    Returns doc_id, n_tokens, ids_sha256 (ids in decimal, joined by a space) and
    decoded_sha256, one row per input row.
    """
    coded = tokenize(docs.select("doc_id", "text"), path).select("doc_id", "token_ids")
    decoded = coded.withColumn("decoded", decoder(path)("token_ids"))
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return token_round_trip(spark.read.parquet(f"{folder}/documents.parquet"))
