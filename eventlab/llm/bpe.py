"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a byte string, exactly one token can come last in the
prefix's encoding.  That token is the one that stays apart from the last
token of what precedes it.  Storing it for each prefix gives the encoding of
all prefixes at once: appending bytes only extends the table, and an edit
only needs the prefixes after it anew.

Ranks come from a file with one base64 token and its rank per line; nothing
is trained here.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.llm.remembered import RememberedPieces
from eventlab.llm.words import slices, text_bytes
from eventlab.session import ship_code

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Prefixes, and pairs of tokens, remembered between texts.
REMEMBERED_PREFIXES = 100_000
#: Pieces of at most this length in bytes share one table of prefixes.
SHARED_PREFIX = 24


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PrefixEncoder:
    """Encodes and decodes texts by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pieces = regex.compile(pattern)
        self._right: dict[int, list[tuple[bytes, float]]] = {}
        self._left: dict[int, list[tuple[bytes, float]]] = {}
        self._made: dict[int, bool] = {}
        self._apart: dict[tuple[int, int], bool] = {}
        self._shared: dict[bytes, int] = {}
        self._met = RememberedPieces(lambda piece: self.encode_piece(piece.encode()))

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes this one; None for a single byte or
        a token that merging never makes."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            found = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            best = min(found)
            if best == math.inf:
                return None
            at = found.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _edges(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """The parts a token consists of, over time, at its left (0) or right (1)
        end, each with the rank of the merge that uses it up."""
        known = (self._left, self._right)[side]
        if token not in known:
            part, used_by, found = self.tokens[token], math.inf, []
            while True:
                found.append((part, used_by))
                halves = self._halves(part)
                if halves is None:
                    break
                part, used_by = halves[side], self.ranks[part]
            known[token] = found
        return known[token]

    def stays_apart(self, before: int, after: int) -> bool:
        """Whether no merge joins two tokens that stand next to each other."""
        pair = (before, after)
        known = self._apart.get(pair)
        if known is None:
            known = True
            for right, right_used in self._edges(before, 1):
                for left, left_used in self._edges(after, 0):
                    rank = self.ranks.get(right + left, math.inf)
                    # Of equal merges the leftmost comes first.
                    if rank < right_used and rank <= left_used and rank != math.inf:
                        known = False
            if len(self._apart) > REMEMBERED_PREFIXES:
                self._apart.clear()
            self._apart[pair] = known
        return known

    def _last_token(self, data: bytes, end: int, last: Callable[[int], int]) -> int:
        """The token that comes last in the encoding of ``data[:end]``, given
        those of shorter prefixes."""
        ranks, apart = self.ranks, self._apart
        for start in range(end - 1, max(-1, end - self.longest - 1), -1):
            token = ranks.get(data[start:end])
            if token is None:
                continue
            if not start:
                if self._whole(token):
                    return token
                continue
            before = last(start)
            stays = apart.get((before, token))
            if self.stays_apart(before, token) if stays is None else stays:
                return token
        raise ValueError("the ranks lack a single byte")

    def extend_prefixes(self, data: bytes, last: list[int]) -> None:
        """Complete the table of last tokens of ``data``: ``last[i]`` belongs to
        the prefix of i + 1 bytes, and what the table holds already stays."""
        for end in range(len(last) + 1, len(data) + 1):
            last.append(self._last_token(data, end, lambda at: last[at - 1]))

    def _shared_last(self, data: bytes, end: int) -> int:
        """As in the table of ``extend_prefixes``, from one table for all short pieces."""
        prefix = data[:end]
        found = self._shared.get(prefix)
        if found is None:
            found = self._shared[prefix] = self._last_token(data, end, lambda at: self._shared_last(data, at))
        return found

    def _whole(self, token: int) -> bool:
        if token not in self._made:
            data = self.tokens[token]
            self._made[token] = len(data) == 1 or self._halves(data) is not None
        return self._made[token]

    def encode_piece(self, data: bytes) -> list[int]:
        """Tokens of one match of the split pattern."""
        if data in self.ranks:
            return [self.ranks[data]]
        found, end = [], len(data)
        if end > SHARED_PREFIX:
            last: list[int] = []
            self.extend_prefixes(data, last)
        while end:
            token = last[end - 1] if len(data) > SHARED_PREFIX else self._shared_last(data, end)
            found.append(token)
            end -= len(self.tokens[token])
        return found[::-1]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and each text's offsets in them."""
        if len(self._shared) > REMEMBERED_PREFIXES:
            self._shared.clear()
        return self._met.ids(map(self.pieces.findall, texts))


def encode_documents(docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text, without special tokens: doc_id, ids.

    A null or empty text has no ids.  The rank file must be readable at
    ``rank_path`` on the driver; tasks get its content with the job.
    """
    ship_code()
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": read_ranks(rank_path)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker's tasks share its copy of the broadcast, and so the pieces it has met.
        if "encoder" not in shared.value:
            shared.value["encoder"] = PrefixEncoder(shared.value["ranks"], pattern)
        encoder = shared.value["encoder"]
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for at, end in slices(offsets):
                texts = [text or "" for text in batch.column(1)[at:end].to_pylist()]
                ids, bounds = encoder.encode(texts)
                found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0)[at:end], found], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """The bytes that token ids stand for: adds ``decoded`` to doc_id, ids."""
    ship_code()
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted(ranks.value, key=ranks.value.get)
        rank = np.array([ranks.value[t] for t in tokens])
        lengths = np.zeros(rank.max() + 1, dtype=np.int64)
        lengths[rank] = [len(t) for t in tokens]
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        for batch in batches:
            lists = batch.column(1)
            bounds = lists.offsets.to_numpy().astype(np.int64)
            for at, end in slices(bounds):
                ids = lists.values.to_numpy()[bounds[at] : bounds[end]]
                ends = np.concatenate([[0], np.cumsum(lengths[ids])])
                spots = np.arange(ends[-1]) + np.repeat(starts[ids] - ends[:-1], lengths[ids])
                offsets = pa.array(ends[bounds[at : end + 1] - bounds[at]], pa.int32())
                found = pa.Array.from_buffers(
                    pa.binary(), end - at, [None, offsets.buffers()[1], pa.py_buffer(data[spots].tobytes())]
                )
                part = batch.slice(at, end - at)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), found], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def token_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode the ``documents`` table in a folder: token count and
    digests of ids and decoded bytes.  ``tokenizers`` is the folder of the rank
    file, by default the environment's TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return decode_documents(encode_documents(docs, path), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
