"""Perplexity by an interpolated modified Kneser-Ney trigram model.

Spark counts words and runs of three words; tasks merge packed, sorted arrays
of 64-bit hashes, so no row per run ever exists.  The lower orders count in how
many different contexts a pair or a word was seen.  The model is a set of files
of sorted hashes with their counts in the shared checkpoint folder.  Scoring
tasks map the files they need into memory and look words up by binary search;
where the folder is not a local path, a task maps its own unnamed copy instead.
A large corpus is counted in several passes, each for some of the words in the
middle of a run, so that only a part of the runs is ever shuffled at once.

A text's tokens are its words (A-Z lower-cased) and one end.  The first word
follows two start marks.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.llm.staging import Staging
from eventlab.llm.words import WordSlice, mix, word_slices
from eventlab.session import ship_code

START, END = np.uint64(0x5374617274000001), np.uint64(0x456E640000000001)
#: Tokens a counting task holds before it hands them on.
HELD = 1 << 20
#: Tokens for each range of the hash space: what one merging task holds.
RANGE_TOKENS = 1_500_000
#: Documents for each range of the words' hashes.
RANGE_DOCUMENTS = 10_000
#: A word with more tokens has its pairs spread over all ranges.
COMMON_TOKENS = RANGE_TOKENS // 10
#: Passes over a corpus of more than so many ranges, a power of two.  More passes need
#: less disk but read the texts more often.
PASSES = 4
#: Model files a task keeps mapped; Linux allows a process about 65,000 mappings.
MAPPED = 20_000
_TOP = np.uint64(0xFFFF << 48)
_PASS = np.uint64(PASSES - 1) << np.uint64(65 - PASSES.bit_length())
_HALF = np.uint64(0xFFFFFFFF << 32)

WORD = np.dtype(
    [("word", "<u8"), ("count", "<i8"), ("followed", "<i8"), ("once", "<i4"), ("twice", "<i4"), ("more", "<i4"), ("before", "<i4")]
)
#: ``count``: after how many different words the pair was seen.
PAIR = np.dtype([("pair", "<u8"), ("count", "<u4")])
TRIPLE = np.dtype([("triple", "<u8"), ("count", "<u4")])
#: Pairs that some word followed at least twice: how often, and how many different
#: words did so once, twice and more often.
CONTEXT = np.dtype([("pair", "<u8"), ("followed", "<i8"), ("once", "<u4"), ("twice", "<u4"), ("more", "<u4")])


def token_pairs(words: WordSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token with the one before it, and each document's end in these arrays."""
    n_docs = len(words.bounds) - 1
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    ends = words.bounds[1:] + np.arange(1, n_docs + 1)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.concatenate([[0], ends[:-1]])] = START
    return before, tokens, ends


def word_before(before: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The word two places before every token, given the one before it."""
    first = np.roll(before, 1)
    first[np.concatenate([[0], ends[:-1]])] = START
    return first


def pair_keys(before: np.ndarray, token: np.ndarray, common: np.ndarray) -> np.ndarray:
    """One hash for each pair.  Pairs with one first word lie close together in the
    order of hashes; those with a common one only belong to the same pass."""
    keys = mix(before * np.uint64(0x9E3779B97F4A7C15) + token)
    shared = np.where(found_at(common, before)[1], _PASS, _TOP)
    return keys & ~shared | before & shared


def triple_keys(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    """One hash for each context and token, in the same range as the context."""
    return context & _HALF | mix(context * np.uint64(0x9E3779B97F4A7C15) + token) & ~_HALF


def found_at(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where wanted values are in sorted keys, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins in columns that are sorted together."""
    if not len(columns[0]):
        return np.empty(0, dtype=np.int64)
    changes = np.logical_or.reduce([x[1:] != x[:-1] for x in columns])
    return np.flatnonzero(np.concatenate([[True], changes]))


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys and the sums of their values."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], *(np.add.reduceat(v[order], starts) for v in values)


def discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more, from how many
    items were seen once to four times."""
    n1, n2, n3, n4 = (max(float(x), 1.0) for x in counts)
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.05, 0.1, 0.15], [0, 0.95, 1.9, 2.85])


def _records(kind: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Columns as records; counts beyond what a field holds stay at its greatest value."""
    rows = np.empty(len(columns[0]), dtype=kind)
    for name, values in zip(kind.names, columns):
        rows[name] = np.minimum(values, np.iinfo(kind[name]).max)
    return rows


def _write(folder: str, rows: np.ndarray) -> str:
    """Write records sorted by their first field.

    Most counts are small, so records whose other fields all fit in a byte are kept
    apart, with a byte for each.  The file holds the number of these, their first
    fields, those of the others, and then the rest of both, so that a search reads
    an array as it lies in the file.
    """
    store, path = fs.FileSystem.from_uri(folder)
    name = uuid.uuid4().hex
    store.create_dir(path, recursive=True)
    first, *rest = rows.dtype.names
    small = np.logical_and.reduce([rows[x] < 256 for x in rest])
    parts = rows[small], rows[~small]
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(np.array([len(parts[0])], dtype="<i8"))
        for part in parts:
            out.write(np.ascontiguousarray(part[first]))
        for part, kind in zip(parts, _rests(rows.dtype)):
            out.write(part[rest].astype(kind))
    return name


def _rests(kind: np.dtype) -> tuple[np.dtype, np.dtype]:
    """A record without its first field: with a byte for each other field, and in full."""
    return np.dtype([(name, "u1") for name in kind.names[1:]]), np.dtype(kind.descr[1:])


def _map(folder: str, name: str, kind: np.dtype) -> list[tuple[np.ndarray, np.ndarray]]:
    """First fields and the rest of a file's small records, and of its others."""
    data = _map_bytes(folder, name)
    small, rests = int(data[:8].view("<i8")[0]), _rests(kind)
    sizes = small, (len(data) - 8 - small * (8 + rests[0].itemsize)) // kind.itemsize
    lengths = [8, *(8 * n for n in sizes), *(n * rest.itemsize for n, rest in zip(sizes, rests))]
    _, *keys, some, others = np.split(data, np.cumsum(lengths)[:-1])
    return [(keys[0].view(kind[0]), some.view(rests[0])), (keys[1].view(kind[0]), others.view(rests[1]))]


def _map_bytes(folder: str, name: str) -> np.ndarray:
    """A file mapped into memory; no file stays open, however many are mapped."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(f"{path}/{name}") as file:
            return np.frombuffer(file.read_buffer(), dtype=np.uint8)
    with tempfile.NamedTemporaryFile() as copy:  # the mapping outlives the name
        with store.open_input_stream(f"{path}/{name}", compression=None) as source:
            while block := source.read(1 << 24):
                copy.write(block)
        copy.flush()
        with pa.memory_map(copy.name) as file:
            return np.frombuffer(file.read_buffer(), dtype=np.uint8)


@dataclass
class SortedRanges:
    """Files of sorted records, each for one range of the first field's values."""

    folder: str
    files: dict[int, str]  # by range number
    ranges: list[int]  # as for range_of
    kind: np.dtype

    def open(self) -> None:
        self.maps = {}

    def _range(self, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        if k not in self.maps:
            if len(self.maps) >= MAPPED:
                self.maps.clear()
            self.maps[k] = _map(self.folder, self.files[k], self.kind)
        return self.maps[k]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The rest of each wanted value's record, zeros where there is none."""
        distinct, back = np.unique(wanted, return_inverse=True)
        small, found = (np.zeros(len(distinct), dtype=rest) for rest in _rests(self.kind))
        cuts = np.searchsorted(range_of(distinct, self.ranges), np.arange(sum(self.ranges) + 1))
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            if k not in self.files:
                continue
            left = np.arange(cuts[k], cuts[k + 1])
            for out, (keys, rest) in zip((small, found), self._range(k)):
                at, there = found_at(keys, distinct[left])
                out[left[there]] = rest[at[there]]
                left = left[~there]
        for name in found.dtype.names:
            found[name] += small[name]
        return found[back]


def range_of(keys: np.ndarray, ranges: list[int]) -> np.ndarray:
    """The number of the range that a hash lies in.  ``ranges`` tells into how many equal
    ranges each of the equal parts of the hash space is cut."""
    sizes = np.array(ranges, dtype=np.uint64)
    at = (keys >> np.uint64(32)) * np.uint64(len(sizes))
    part = (at >> np.uint64(32)).astype(np.int64)
    within = (at & ~_HALF) * sizes[part] >> np.uint64(32)
    return ((np.cumsum(sizes) - sizes)[part] + within).astype(np.int64)


def _packed(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per range number, which must be in order, with its columns' values as bytes."""
    starts = run_starts(part)
    ends = [*starts[1:], len(part)]
    data = {"part": pa.array(part[starts], pa.int64())}
    for name, values in columns.items():
        data[name] = pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
    return pa.RecordBatch.from_pydict(data)


def _joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype=kind), *(np.frombuffer(x.as_buffer(), dtype=kind) for x in table[name])])


def _placed(keys: np.ndarray, some: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values of some of the sorted keys laid out for all of them, zero elsewhere."""
    out = np.zeros(len(keys), dtype=values.dtype)
    out[np.searchsorted(keys, some)] = values
    return out


def _count_words(texts: DataFrame, ranges: list[int]) -> DataFrame:
    """Packed word counts of each task: part, word, count, total."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out():
            words, counts = summed(*(np.concatenate(x) for x in zip(*held)))
            part = range_of(words, ranges)
            batch = _packed(part, word=words, count=counts)
            totals = np.add.reduceat(counts, np.searchsorted(part, batch["part"].to_numpy()))
            return batch.append_column("total", pa.array(totals))

        held, size = [], 0
        for batch in batches:
            for _, _, words in word_slices(batch.column(0), lower=True):
                found, counts = np.unique(token_pairs(words)[1], return_counts=True)
                held.append((found, counts))
                size += len(found)
                if size > HELD:
                    yield out()
                    held, size = [], 0
        if held:
            yield out()

    return texts.mapInArrow(run, "part long, word binary, count binary, total long")


def _common_words(counted: DataFrame) -> np.ndarray:
    """Words counted more than ``COMMON_TOKENS`` times: at most ten for each range of pairs."""

    def pick(table: pa.Table) -> pa.Table:
        words, counts = summed(_joined(table, "word", "<u8"), _joined(table, "count", "<i8"))
        return pa.table({"word": words[counts > COMMON_TOKENS].view(np.int64)})

    found = counted.groupBy("part").applyInArrow(pick, "word long").toArrow()["word"].to_numpy()
    return np.sort(found.view(np.uint64))


def _packed_pairs(before: np.ndarray, tokens: np.ndarray, ranges: list[int], common: np.ndarray) -> pa.RecordBatch:
    """Packed counts of pairs: part, token, count, and each first word once with the
    number of pairs it has there: before, length."""
    keys = pair_keys(before, tokens, common)
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    counts = np.diff([*starts, len(keys)]).astype(np.uint32)
    before, tokens, part = before[order[starts]], tokens[order[starts]], range_of(keys[starts], ranges)
    return _by_word(part, before, "before", token=tokens, count=counts)


def _by_word(part: np.ndarray, word: np.ndarray, name: str, **columns: np.ndarray) -> pa.RecordBatch:
    """Packed rows in which each word stands once, with its number of values in ``length``."""
    order = np.lexsort((word, part))
    word, part = word[order], part[order]
    starts = run_starts(word, part)
    lengths = np.diff([*starts, len(part)]).astype(np.uint32)
    words = _packed(part[starts], **{name: word[starts]}, length=lengths)
    rest = _packed(part, **{k: v[order] for k, v in columns.items()})
    return pa.RecordBatch.from_arrays([*words.columns, *rest.columns[1:]], ["part", name, "length", *columns])


def _count_triples(texts: DataFrame, ranges: list[int], turn: int, common: np.ndarray) -> DataFrame:
    """Packed counts of each task's runs of three words whose middle word has its
    ``turn``: part, first, token, count, and each middle word once with its number of
    runs there: middle, length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out():
            first, middle, tokens = (np.concatenate(x) for x in zip(*held))
            keys = triple_keys(pair_keys(middle, first, common), tokens)
            order = np.argsort(keys)
            keys = keys[order]
            starts = run_starts(keys)
            counts = np.diff([*starts, len(keys)]).astype(np.uint32)
            some, part = order[starts], range_of(keys[starts], ranges)
            return _by_word(part, middle[some], "middle", first=first[some], token=tokens[some], count=counts)

        held, size = [], 0
        for batch in batches:
            for _, _, words in word_slices(batch.column(0), lower=True):
                before, tokens, ends = token_pairs(words)
                now = range_of(before, [1] * len(ranges)) == turn
                held.append((word_before(before, ends)[now], before[now], tokens[now]))
                size += len(held[-1][0])
                if size > HELD:
                    yield out()
                    held, size = [], 0
        if held:
            yield out()

    return texts.mapInArrow(run, "part long, middle binary, length binary, first binary, token binary, count binary")


def _merge_triples(counted: DataFrame, folder: str, ranges: list[int], common: np.ndarray) -> DataFrame:
    """Write each range's runs of three words, and the pairs they begin with, as a file each.
    The pairs they end with go on as packed rows, counted once for each different
    word before them, with the files and how many runs were seen 1 to 4 times."""

    def merge(table: pa.Table) -> pa.Table:
        middle = np.repeat(_joined(table, "middle", "<u8"), _joined(table, "length", "<u4"))
        tokens = _joined(table, "token", "<u8")
        contexts = pair_keys(middle, _joined(table, "first", "<u8"), common)
        keys = triple_keys(contexts, tokens)
        order = np.argsort(keys)
        keys = keys[order]
        starts = run_starts(keys)
        counts = np.add.reduceat(_joined(table, "count", "<u4")[order].astype(np.int64), starts)
        some = order[starts]
        file = _write(f"{folder}/triples", _records(TRIPLE, keys[starts], counts))
        del keys, order
        found = summed(contexts[some], counts, *(x.astype(np.int64) for x in (counts == 1, counts == 2, counts > 2)))
        again = found[1] > 1
        contexts = _records(CONTEXT, *(x[again] for x in found))
        context_file = _write(f"{folder}/contexts", contexts) if len(contexts) else None
        out = pa.Table.from_batches([_packed_pairs(middle[some], tokens[some], ranges, common)])
        return _with_files(out, table, counts, file=file, context_file=context_file)

    columns = "part long, before binary, length binary, token binary, count binary"
    return counted.groupBy("part").applyInArrow(merge, f"{columns}, {FILES}, context_file string")


#: What a merged range tells of its files.
FILES = "range long, seen array<long>, file string"


def _with_files(out: pa.Table, table: pa.Table, counts: np.ndarray, **files: str | None) -> pa.Table:
    """Add the range's number, how many counts are 1 to 4, and its files to the first row."""
    seen = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
    rest = [None] * (len(out) - 1)
    out = out.append_column("range", pa.array([table["part"][0].as_py(), *rest], pa.int64()))
    out = out.append_column("seen", pa.array([seen, *rest], pa.list_(pa.int64())))
    for name, file in files.items():
        out = out.append_column(name, pa.array([file, *rest], pa.string()))
    return out


#: What words gather from the pairs they are in.
GATHERED = {name: WORD[name].str for name in ("followed", "once", "twice", "more", "before")}


def _merge_pairs(counted: DataFrame, folder: str, word_ranges: list[int], common: np.ndarray) -> DataFrame:
    """Write each range's pair counts as one file; what words gather from pairs
    goes on as packed rows, with the file and how many pairs were seen 1 to 4 times."""

    def merge(table: pa.Table) -> pa.Table:
        before = np.repeat(_joined(table, "before", "<u8"), _joined(table, "length", "<u4"))
        tokens = _joined(table, "token", "<u8")
        keys = pair_keys(before, tokens, common)
        order = np.argsort(keys)
        keys = keys[order]
        starts = run_starts(keys)
        counts = np.add.reduceat(_joined(table, "count", "<u4")[order].astype(np.int64), starts)
        before, tokens = before[order[starts]], tokens[order[starts]]
        file = _write(folder, _records(PAIR, keys[starts], counts))
        del keys, order
        firsts, *sums = summed(before, counts, *(x.astype(np.int32) for x in (counts == 1, counts == 2, counts > 2)))
        seconds, different = np.unique(tokens, return_counts=True)
        words = np.union1d(firsts, seconds)
        columns = [*(_placed(words, firsts, x) for x in sums), _placed(words, seconds, different)]
        gathered = {name: x.astype(kind) for (name, kind), x in zip(GATHERED.items(), columns)}
        out = pa.Table.from_batches([_packed(range_of(words, word_ranges), word=words, **gathered)])
        return _with_files(out, table, counts, file=file)

    columns = ", ".join(f"{name} binary" for name in ("word", *GATHERED))
    return counted.groupBy("part").applyInArrow(merge, f"part long, {columns}, {FILES}")


def _merge_words(counted: DataFrame, gathered: DataFrame, folder: str) -> DataFrame:
    """Write each range's words as one file: part, file, words, pairs, seen (by how many
    different words 1 to 4 times)."""

    def merge(key: tuple[pa.Scalar, ...], counted: pa.Table, gathered: pa.Table) -> pa.Table:
        tokens, counts = summed(_joined(counted, "word", "<u8"), _joined(counted, "count", "<i8"))
        columns = (_joined(gathered, name, kind) for name, kind in GATHERED.items())
        paired, *sums = summed(_joined(gathered, "word", "<u8"), *columns)
        words = np.union1d(tokens, paired)
        found = np.empty(len(words), dtype=WORD)
        found["word"], found["count"] = words, _placed(words, tokens, counts)
        for name, values in zip(GATHERED, sums):
            found[name] = _placed(words, paired, values)
        seen = [int((found["before"] == k).sum()) for k in (1, 2, 3, 4)]
        return pa.table(
            {
                "part": [key[0].as_py()],
                "file": [_write(folder, found)],
                "words": [len(tokens)],
                "pairs": [int(found["before"].sum())],
                "seen": [seen],
            }
        )

    both = counted.groupBy("part").cogroup(gathered.groupBy("part"))
    return both.applyInArrow(merge, "part long, file string, words long, pairs long, seen array<long>")


def _interpolated(count: np.ndarray, context: np.ndarray, take: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probabilities from discounted counts after a context, what the discounts free
    going to the lower order; that order alone where the context was never seen."""
    followed = np.maximum(context["followed"], 1)
    back = (take[1] * context["once"] + take[2] * context["twice"] + take[3] * context["more"]) / followed
    back = np.where(context["followed"] > 0, back, 1.0)
    return (count - take[np.minimum(count, 3).astype(np.int64)]) / followed + back * lower


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a query's shuffle files as soon as its result is written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@dataclass
class TrigramModel:
    words: SortedRanges
    pairs: SortedRanges
    triples: SortedRanges
    contexts: SortedRanges
    common: np.ndarray
    tokens: int  # in the training texts
    vocabulary: int
    distinct_pairs: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    freed: float  # share of the lowest order that discounting frees

    def open(self) -> TrigramModel:
        """Map the files; call once in each task."""
        for files in (self.words, self.pairs, self.triples, self.contexts):
            files.open()
        return self

    def score(self, words: WordSlice) -> dict[str, np.ndarray]:
        """Per document: tokens, known tokens, and the log10 probability under this
        model and under single words with 0.1 added to each count."""
        before, tokens, ends = token_pairs(words)
        word, starts = self.words.find(tokens), np.concatenate([[0], ends[:-1]])
        context = np.roll(word, 1)  # what is known of the token before
        context[starts] = self.words.find(before[:1])
        pair = self.pairs.find(pair_keys(before, tokens, self.common))["count"].astype(np.float64)
        total = max(1, self.distinct_pairs)
        spread = self.word_discounts
        seen = word["before"].astype(np.float64)
        # The lowest order counts how many different words come before a word; what
        # discounting frees is shared evenly by the vocabulary and one unknown word.
        single = (seen - spread[np.minimum(word["before"], 3)]) / total + self.freed / (self.vocabulary + 1)
        chance = _interpolated(pair, context, self.pair_discounts, single)
        # A pair that is in no file of contexts but was seen, was followed once.
        contexts = pair_keys(before, word_before(before, ends), self.common)
        context = self.contexts.find(contexts)
        seen = np.roll(pair, 1) > 0
        seen[starts] = self.tokens > 0
        seen &= context["followed"] == 0
        context["followed"][seen] = context["once"][seen] = 1
        triple = self.triples.find(triple_keys(contexts, tokens))["count"].astype(np.float64)
        chance = _interpolated(triple, context, self.triple_discounts, chance)
        count = word["count"]
        base = np.log10((count + 0.1) / (self.tokens + 0.1 * (self.vocabulary + 1)))
        return {
            "n_tokens": np.diff([0, *ends]),
            "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(np.log10(chance), starts),
        }


def train_trigrams(docs: DataFrame) -> TrigramModel:
    """Count the texts of ``docs`` into a model in the shared checkpoint folder."""
    ship_code()
    staging = Staging(docs.sparkSession, "perplexity")
    texts = docs.select(F.col("text").cast("string"))
    each = max(1, -(-docs.count() // (RANGE_DOCUMENTS * PASSES)))
    word_ranges = [each] * PASSES
    counted = staging.save(_count_words(texts, word_ranges), "word-counts")
    totals = counted.groupBy(F.floor(F.col("part") / each).alias("turn")).agg(F.sum("total").alias("n")).collect()
    totals = {r["turn"]: r["n"] for r in totals}
    tokens = sum(totals.values())
    common = _common_words(counted)
    ranges = [max(1, tokens // RANGE_TOKENS)]
    if ranges[0] > PASSES:
        ranges = [max(1, -(-totals.get(turn, 0) // RANGE_TOKENS)) for turn in range(PASSES)]
    runs, files, gathered = [], [], []
    with freed_shuffles(docs.sparkSession):
        for turn in range(len(ranges)):
            triples = _merge_triples(_count_triples(texts, ranges, turn, common), staging.root, ranges, common)
            triples = staging.save(triples, f"triple-pairs-{turn}")
            runs += triples.filter("file is not null").select("range", "file", "context_file", "seen").collect()
            merged = _merge_pairs(triples, f"{staging.root}/pairs", word_ranges, common)
            gathered.append(staging.save(merged, f"pair-words-{turn}"))
            staging.drop(f"triple-pairs-{turn}")
            files += gathered[-1].filter("file is not null").select("range", "file", "seen").collect()
        merged, found = reduce(DataFrame.unionByName, gathered), []
        for turn in range(len(ranges)):
            now = F.floor(F.col("part") * len(ranges) / sum(word_ranges)) == turn
            words = _merge_words(counted.filter(now), merged.filter(now), f"{staging.root}/words")
            found += staging.save(words, f"words-written-{turn}").collect()
        for name in ("word-counts", *(f"pair-words-{turn}" for turn in range(len(ranges)))):
            staging.drop(name)
    word_discounts = discounts(np.sum([r["seen"] for r in found] or [[0] * 4], axis=0))
    distinct = sum(r["pairs"] for r in found)
    seen = np.sum([r["seen"] for r in found] or [[0] * 4], axis=0)
    vocabulary = sum(r["words"] for r in found)
    freed = word_discounts[1] * seen[0] + word_discounts[2] * seen[1] + word_discounts[3] * (vocabulary - seen[0] - seen[1])
    return TrigramModel(
        SortedRanges(f"{staging.root}/words", {r["part"]: r["file"] for r in found}, word_ranges, WORD),
        SortedRanges(f"{staging.root}/pairs", {r["range"]: r["file"] for r in files}, ranges, PAIR),
        SortedRanges(f"{staging.root}/triples", {r["range"]: r["file"] for r in runs}, ranges, TRIPLE),
        SortedRanges(f"{staging.root}/contexts", {r["range"]: r["context_file"] for r in runs if r["context_file"]}, ranges, CONTEXT),
        common,
        tokens,
        vocabulary,
        distinct,
        discounts(np.sum([r["seen"] for r in runs] or [[0] * 4], axis=0)),
        discounts(np.sum([r["seen"] for r in files] or [[0] * 4], axis=0)),
        word_discounts,
        freed / distinct if distinct else 1.0,
    )


def score_texts(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Score every text: doc_id, n_tokens, n_known, base_score, score (see
    ``TrigramModel.score``).  A null or empty text consists of its end alone."""
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model.open()
        for batch in batches:
            for at, end, words in word_slices(batch.column(1), lower=True):
                found = model.score(words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:end], *(pa.array(x) for x in found.values())], ["doc_id", *found]
                )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def perplexity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of a folder's ``documents``, learned from nine tenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    model = train_trigrams(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
