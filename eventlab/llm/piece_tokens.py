"""SentencePiece encoding and decoding that keeps every piece's place in the text.

A text is first normalised: at each position the longest prefix that the
model's compiled character map knows is replaced, any other character is
copied, and each byte written records the byte it came from.  White space
becomes a visible mark.  Pieces are then merged by score, and the record
projects each of them back to the bytes of the original text.

Works with BPE models that fall back to bytes; nothing is trained here.
"""

from __future__ import annotations

import codecs
import heapq
import math
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.llm.remembered import RememberedPieces
from eventlab.llm.words import slices, text_bytes
from eventlab.session import ship_code

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Kinds of pieces and the kind of model, as numbered in model files.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE_MODEL = 2
#: Characters up to which a part is merged without a heap.
SHORT = 64


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of every field of a protocol buffer message."""

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    at = 0
    while at < len(data):
        number, wire = divmod(varint(), 8)
        if wire == 0:
            yield number, varint()
        else:
            size = varint() if wire == 2 else {1: 8, 5: 4}[wire]
            yield number, data[at : at + size]
            at += size


@dataclass
class PieceModel:
    """What encoding and decoding need of a model file."""

    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    char_map: bytes = b""
    dummy_prefix: bool = True
    trim_spaces: bool = True
    begin: int = 1
    end: int = 2
    unknown_text: str = " ⁇ "

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model, trainer, normalizer = cls(), {}, {}
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                model.pieces.append(piece[1].decode())
                model.scores.append(struct.unpack("<f", piece.get(2, bytes(4)))[0])
                model.kinds.append(piece.get(3, NORMAL))
            elif number == 2:
                trainer |= dict(_fields(value))
            elif number == 3:
                normalizer |= dict(_fields(value))
        if trainer.get(3) != BPE_MODEL or not trainer.get(35) or trainer.get(24) or not set(model.kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only BPE models with byte fallback, spaces before words and no pieces of the user's own are read")
        if not normalizer.get(5, 1):
            raise ValueError("the model does not mark white space")
        model.char_map = normalizer.get(2, b"")
        model.dummy_prefix, model.trim_spaces = bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1))
        model.begin, model.end = trainer.get(41, 1), trainer.get(42, 2)
        model.unknown_text = trainer.get(44, model.unknown_text.encode()).decode()
        return model


class CharacterMap:
    """The compiled map of a model: a double-array trie of byte strings, each
    leading to its replacement."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, dtype="<u4", count=size // 4, offset=4).tolist()
        self.texts = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest key that starts at a position."""
        units, found = self.units, None
        node = _offset(units[0])
        for end in range(at, len(data)):
            node ^= data[end]
            unit = units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= _offset(unit)
            if unit >> 8 & 1:
                found = units[node] & 0x7FFFFFFF, end + 1 - at
        if found is None:
            return None
        start, length = found
        return self.texts[start : self.texts.index(b"\0", start)], length


def _offset(unit: int) -> int:
    """Distance from a trie node to its children."""
    return (unit >> 10) << ((unit & 0x200) >> 6)


class PairMerger:
    """Merges many short words side by side, one pair of each at a time."""

    #: Words merged at once; the tables for them then fit a processor's cache.
    WORDS = 4096

    def __init__(self, known: dict[str, int], rank: dict[str, float]):
        self.size = max(known.values(), default=0) + 1
        self.of_char = np.full(0x110000, -1, dtype=np.int32)
        for piece, i in known.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        joins = sorted(
            (known[p[:k]] * self.size + known[p[k:]], i) for p, i in known.items() for k in range(1, len(p)) if p[:k] in known and p[k:] in known
        )
        self.pairs, self.joined = np.array([*joins, (1 << 62, -1)], dtype=np.int64).T.copy()
        # Place of each piece's score among all scores; the last entry stands for no piece.
        self.order = np.full(self.size + 1, np.iinfo(np.int32).max, dtype=np.int32)
        self.order[list(known.values())] = np.unique([rank[p] for p in known], return_inverse=True)[1]

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two pieces make together, or -1."""
        pairs = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.size + right)
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.joined[at], -1)

    def merge(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The words of up to SHORT characters that are all pieces of their own, the ids
        of all these words in a row, and how many each has."""
        words = sorted((w for w in words if len(w) <= SHORT), key=len)
        done, ids, counts = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(words), self.WORDS):
            part = words[at : at + self.WORDS]
            lengths = np.fromiter(map(len, part), np.int64, len(part))
            chars = self.of_char[np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), dtype="<u4")]
            # One column more than the longest word has characters stands for its end.
            width = int(lengths[-1]) + 1
            inside = np.arange(width) < lengths[:, None]
            table = np.full(inside.shape, -1, dtype=np.int64)
            table[inside] = chars
            whole = ((table >= 0) == inside).all(axis=1)
            table = table[whole]
            done += [w for w, ok in zip(part, whole.tolist()) if ok]
            self._merge_table(table)
            ids.append(table[table >= 0])
            counts.append((table >= 0).sum(axis=1))
        return done, np.concatenate(ids), np.concatenate(counts)

    def _merge_table(self, table: np.ndarray) -> None:
        """Merges each row's pieces in place; a piece joined to the one before leaves -1."""
        rows, width = table.shape
        flat = table.reshape(-1)
        after, before = np.arange(flat.size) + 1, np.arange(flat.size) - 1
        joined = np.full(table.shape, -1, dtype=np.int64)
        joined[:, :-1] = self.join(table[:, :-1], table[:, 1:])
        order, joined = self.order[joined], joined.reshape(-1)
        ranks, live = order.reshape(-1), np.arange(rows)
        while live.size:
            best = live * width + order[live].argmin(axis=1)
            found = joined[best] >= 0
            live, best = live[found], best[found]
            right = after[best]
            flat[best] = joined[best]
            flat[right] = joined[right] = -1
            ranks[right] = self.order[-1]
            after[best] = following = after[right]
            before[following] = best
            # The first piece of a row has none before it: its place then stands for itself.
            first = best % width == 0
            left = np.where(first, best, before[best])
            for a, b in ((left, best), (best, following)):
                new = self.join(np.where(first & (a is left), -1, flat[a]), flat[b])
                joined[a] = new
                ranks[a] = self.order[new]


class PieceEncoder:
    """Encodes and decodes texts by a model's pieces."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.char_map = CharacterMap(model.char_map) if model.char_map else None
        self.known = {p: i for i, (p, kind) in enumerate(zip(model.pieces, model.kinds)) if kind == NORMAL}
        self.rank = {p: -model.scores[i] for p, i in self.known.items()}
        self.of_byte = {int(p[3:5], 16): i for i, (p, kind) in enumerate(zip(model.pieces, model.kinds)) if kind == BYTE}
        self.parts = re.compile(self._part_pattern())
        self.met = RememberedPieces(self.merge, encode_many=PairMerger(self.known, self.rank).merge)
        self.written = np.array([1 if kind == BYTE else len(p.encode()) for p, kind in zip(model.pieces, model.kinds)])
        shown = {NORMAL: lambda p: p.replace(SPACE, " ").encode(), BYTE: lambda p: bytes([int(p[3:5], 16)])}
        shown |= {CONTROL: lambda p: b"", UNKNOWN: lambda p: model.unknown_text.encode()}
        texts = [shown[kind](p) for p, kind in zip(model.pieces, model.kinds)]
        self.lengths = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.spaced = np.array([p.startswith(SPACE) and kind == NORMAL for p, kind in zip(model.pieces, model.kinds)])

    def _part_pattern(self) -> str:
        """Cuts a text only where no piece, and so no merge, reaches across: before
        spaces, and between a letter and marks that no piece has after a letter."""
        inner = {a + b for piece in self.known for a, b in zip(piece, piece[1:])}
        if any(b == SPACE != a for a, b in inner):
            return "(?s:.+)"
        others = re.escape("".join(sorted({a for a, _ in inner if a.isalnum() and not a.isalpha()})))
        taken = {b for a, b in inner if a.isalpha()}
        marks = re.escape("".join(sorted(c for c in self.known if len(c) == 1 and not c.isalnum() and c not in taken)))
        return rf"{SPACE}*[^\w{SPACE}]*[^\W\d_{others}]++(?=[{SPACE}{marks}]|\Z)|{SPACE}*[^{SPACE}]+|{SPACE}+"

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the byte of
        the original that it came from."""
        model, data = self.model, text.encode()
        if self.char_map is None and not model.trim_spaces:
            raw = np.frombuffer(data, dtype=np.uint8)
            source = np.repeat(np.arange(len(raw)), np.where(raw == 32, 3, 1))
            lead = 3 if model.dummy_prefix and data else 0
            return SPACE * (lead // 3) + text.replace(" ", SPACE), np.concatenate([np.zeros(lead, int), source, [len(raw)]])
        out, source, at, mark, after_space = bytearray(), [], 0, SPACE.encode(), model.trim_spaces
        while at < len(data):
            found = self.char_map.longest(data, at) if self.char_map else None
            if found:
                new, used = found
            else:
                used = 1 if data[at] < 128 else 2 if data[at] < 224 else 3 if data[at] < 240 else 4
                new = data[at : at + used]
            if after_space:
                new = new.lstrip(b" ")
            if not out and model.dummy_prefix and (new or not model.trim_spaces):
                out += mark
                source += [at] * 3
            after_space = model.trim_spaces and (new.endswith(b" ") if new else after_space)
            new = new.replace(b" ", mark)
            out += new
            source += range(at, at + used) if not found and len(new) == used else [at] * len(new)
            at += used
        end = len(data)
        while model.trim_spaces and out.endswith(mark):
            end = source[-3]
            del out[-3:], source[-3:]
        return out.decode(), np.array([*source, end])

    def merge(self, part: str) -> list[int]:
        """Ids of a normalised text: of all neighbours, the pair with the best
        score is joined first, of equal ones the leftmost."""
        ids, known = [], self.known
        for text in (self._merge_short if len(part) <= SHORT else self._merge_long)(list(part)):
            found = known.get(text)
            if found is None:
                ids.extend(self.of_byte[b] for b in text.encode())
            else:
                ids.append(found)
        return ids

    def _merge_short(self, texts: list[str]) -> list[str]:
        """Looks through all pairs for each merge, which is fastest for a word."""
        rank, none = self.rank.get, math.inf
        ranks = [rank(a + b, none) for a, b in zip(texts, texts[1:])]
        while ranks:
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            texts[at : at + 2] = [joined] = [texts[at] + texts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(texts[at - 1] + joined, none)
            if at < len(ranks):
                ranks[at] = rank(joined + texts[at + 1], none)
        return texts

    def _merge_long(self, texts: list[str]) -> list[str]:
        """Keeps the pairs in a heap, so that time grows little faster than length."""
        rank = self.rank
        after, before = list(range(1, len(texts) + 1)), list(range(-1, len(texts) - 1))
        waiting = [(rank[a + b], i, len(a + b)) for i, (a, b) in enumerate(zip(texts, texts[1:])) if a + b in rank]
        heapq.heapify(waiting)
        while waiting:
            _, left, length = heapq.heappop(waiting)
            right = after[left]
            if not texts[left] or right == len(texts) or len(texts[left]) + len(texts[right]) != length:
                continue
            texts[left] += texts[right]
            texts[right] = ""
            after[left] = following = after[right]
            if following < len(texts):
                before[following] = left
            for a, b in ((before[left], left), (left, following)):
                if a >= 0 and b < len(texts):
                    joined = texts[a] + texts[b]
                    if joined in rank:
                        heapq.heappush(waiting, (rank[joined], a, len(joined)))
        return list(filter(None, texts))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row with a begin and an end id around each, the
        bytes (start, end) of its text that each covers, and each text's offsets."""
        normal, sources = zip(*map(self.normalise, texts)) if texts else ((), ())
        ids, bounds = self.met.ids(map(self.parts.findall, normal))
        # A text's pieces write its normalised bytes one after the other; one place more is its end.
        written = np.concatenate([[0], np.cumsum(self.written[ids])])
        doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
        source = np.concatenate([*sources, np.zeros(0, int)])
        starts, ends = source[written[:-1] + doc], source[written[1:] + doc]
        sizes = np.array([s[-1] for s in sources], dtype=np.int64)
        nothing = np.zeros(len(texts), dtype=np.int64)
        begin, end = nothing + self.model.begin, nothing + self.model.end
        around = np.stack([bounds[:-1], bounds[1:]], axis=1).ravel()
        put = lambda values, low, high: np.insert(values, around, np.stack([low, high], axis=1).ravel())
        return put(ids, begin, end), put(starts, nothing, sizes), put(ends, nothing, sizes), bounds + 2 * np.arange(len(bounds))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The text of each row of ids.  Bytes that form no character become U+FFFD each."""
        lengths, starts = self.lengths[ids], self.starts[ids]
        if self.model.dummy_prefix or self.model.trim_spaces:
            # The space before the first word was not in the text.
            visible = np.append(np.flatnonzero(lengths), len(ids))
            first = visible[np.searchsorted(visible, bounds[:-1])]
            first = first[first < bounds[1:]]
            first = first[self.spaced[ids[first]]]
            lengths[first] -= 1
            starts[first] += 1
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        data = self.bytes[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)].tobytes()
        found = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(ends[bounds].tobytes()), pa.py_buffer(data)])
        try:
            found.validate(full=True)
        except pa.ArrowInvalid:
            codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))
            cuts = ends[bounds].tolist()
            found = pa.array([data[a:b].decode(errors="each-byte") for a, b in zip(cuts, cuts[1:])], pa.large_string())
        return found


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Pieces of every text: doc_id, ids, starts, ends, packed.

    Each text has a begin and an end id around its pieces; a null or empty text
    has only these.  ``starts`` and ``ends`` are the bytes of the original text
    that each piece covers, in UTF-8; a piece for a single byte covers that byte.
    ``packed`` holds the ids as files of tokens do, in four bytes each, lowest first.
    The model file must be readable at ``model_path`` on the driver; tasks get
    its content with the job.
    """
    ship_code()
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"model": file.read()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for at, end in slices(offsets):
                ids, starts, ends, bounds = encoder.encode([text or "" for text in batch.column(1)[at:end].to_pylist()])
                cuts, byte_cuts = pa.array(bounds, pa.int32()), pa.array(4 * bounds, pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (ids, starts, ends)]
                packed = pa.Array.from_buffers(pa.binary(), end - at, [None, byte_cuts.buffers()[1], pa.py_buffer(ids.astype("<i4").tobytes())])
                yield pa.RecordBatch.from_arrays([batch.column(0)[at:end], *lists, packed], names)

    names = ["doc_id", "ids", "starts", "ends", "packed"]
    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>, packed binary"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def _encoder(shared: dict) -> PieceEncoder:
    """A worker's tasks share its copy of the broadcast, and so the pieces it has met."""
    if "encoder" not in shared:
        shared["encoder"] = PieceEncoder(PieceModel.parse(shared["model"]))
    return shared["encoder"]


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """The texts that ids stand for: adds ``decoded`` to the given columns, of
    which ``ids`` is one.  Begin and end ids stand for nothing."""
    ship_code()
    with open(model_path, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast({"model": file.read()})
    place, names = encoded.columns.index("ids"), [*encoded.columns, "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            bounds = batch.column(place).offsets.to_numpy().astype(np.int64)
            values = batch.column(place).values.to_numpy()
            for at, end in slices(bounds):
                found = encoder.decode(values[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at])
                yield pa.RecordBatch.from_arrays([*batch.slice(at, end - at).columns, found.cast(pa.string())], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded string")


def piece_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode the ``documents`` table in a folder: number of ids, digests
    of ids and decoded text, and the bytes of the text that its pieces cover.
    ``tokenizers`` is the folder of the model file, by default the environment's
    TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), path)
    covered = F.array_max("ends").cast("long").alias("covered_bytes")
    encoded = encoded.select("doc_id", "ids", F.sha2("packed", 256).alias("ids_sha256"), covered)
    return decode_pieces(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        "covered_bytes",
    )
