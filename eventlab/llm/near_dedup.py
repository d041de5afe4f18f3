"""Near-duplicate documents by one-permutation MinHash.

A document's set of word shingles is hashed once; the hash range is cut into
bins and each bin keeps its smallest hash.  An empty bin borrows from another
one, picked by a probe sequence that is the same for all documents (optimal
densification).  Bands of bins send similar documents to common buckets, where
each is compared with one centre: edges form stars, as many as there are documents.

The centre may be unlike documents that are similar to each other.  So buckets
that still hold several groups are searched whole, in blocks: a few bits of each
bin tell which documents might be similar, and those that hang together, a
cloud, are compared on their full shingle sets.  Pairs are looked at inside a
block and only links leave it, so tables stay as long as the documents are many.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.llm.components import connected_components
from eventlab.llm.staging import Staging
from eventlab.llm.words import WordSlice, mix, word_slices
from eventlab.session import ship_code

BANDS = 32
BAND_ROWS = 4
#: Bits kept of each bin for a first comparison, a plane of all bins for each.
PLANES = 4
PLANE_WORDS = BANDS * BAND_ROWS // 64
#: Documents, and shingles, in a block; two blocks at a time are compared.
BLOCK = 512
BLOCK_SHINGLES = 1 << 20


def shingle_sets(words: WordSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, sorted, and each one's document.
    A document with fewer words than ``width`` has its whole sequence as one."""
    first, hashes = words.windows(width)
    sizes = np.diff(words.bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    docs = np.concatenate([words.docs()[first], short])
    hashes = np.concatenate([hashes, words.whole(short)])
    order = np.lexsort((hashes, docs))
    docs, hashes = docs[order], hashes[order]
    new = np.ones(len(docs), dtype=bool)
    new[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
    return docs[new], hashes[new]


def signatures(docs: np.ndarray, hashes: np.ndarray, n_docs: int, bins: int) -> np.ndarray:
    """One-permutation MinHash with optimal densification, a row per document;
    rows of documents without shingles are zero.  Input as of ``shingle_sets``."""
    slot = (hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    cell = docs * bins + slot.astype(np.int64)
    first = np.ones(len(cell), dtype=bool)
    first[1:] = cell[1:] != cell[:-1]
    found = np.zeros(n_docs * bins, dtype=np.uint64)
    full = np.zeros(n_docs * bins, dtype=bool)
    found[cell[first]], full[cell[first]] = hashes[first], True
    has_any = full.reshape(n_docs, bins).any(axis=1)
    empty, turn = np.flatnonzero(~full & np.repeat(has_any, bins)), 0
    while len(empty):
        turn += 1
        probe = mix((empty % bins + turn * bins).astype(np.uint64)) % np.uint64(bins)
        source = empty - empty % bins + probe.astype(np.int64)
        hit = full[source]
        found[empty[hit]] = found[source[hit]]
        empty = empty[~hit]
    return found.reshape(n_docs, bins)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """Bucket of each document in each band."""
    keys = np.zeros((len(signature), signature.shape[1] // rows), dtype=np.uint64)
    for r in range(rows):
        keys = mix(keys * np.uint64(31) + signature[:, r::rows])
    return mix(keys + np.arange(keys.shape[1], dtype=np.uint64))


def sketches(signature: np.ndarray) -> np.ndarray:
    """The lowest bits of each bin, packed by planes: a row of 64-bit words per document."""
    bits = [np.packbits((signature >> np.uint64(k) & np.uint64(1)).astype(np.uint8), axis=1) for k in range(PLANES)]
    return np.ascontiguousarray(np.concatenate(bits, axis=1)).view(np.int64)


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """Set size, a 128-bit digest of the set, the buckets and the sketch of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, words in word_slices(batch.column(1), lower=True):
                n = end - at
                doc, hashes = shingle_sets(words, width)
                sizes = np.bincount(doc, minlength=n)
                signature = signatures(doc, hashes, n, BANDS * BAND_ROWS)
                keys, sketch = band_keys(signature, BAND_ROWS), sketches(signature)
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                digests = []
                for salt in (1, 2):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(salt)))])
                    digests.append(pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)))
                lists = [
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
                    for x in (keys.view(np.int64), sketch)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:end], pa.array(sizes.astype(np.int64)), *digests, *lists],
                    ["doc_id", "n_shingles", "digest_1", "digest_2", "buckets", "sketch"],
                )

    schema = "doc_id long, n_shingles long, digest_1 long, digest_2 long, buckets array<long>, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def _similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (doc_id, centre) whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(batch.num_rows, dtype=bool)
            left, right = (word_slices(batch.column(k), lower=True) for k in (2, 3))
            sets: list[list[np.ndarray]] = [[], []]
            for side, parts in enumerate((left, right)):
                for at, end, words in parts:
                    doc, hashes = shingle_sets(words, width)
                    sets[side] += np.split(hashes, np.searchsorted(doc, np.arange(1, end - at)))
            for i, (a, b) in enumerate(zip(*sets)):
                both = len(np.intersect1d(a, b, assume_unique=True))
                good[i] = 100 * both >= percent * (len(a) + len(b) - both)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(good)], ["doc_id", "centre", "similar"])

    named = texts.select(F.col("doc_id").alias("centre"), F.col("text").alias("centre_text"))
    full = pairs.join(texts, "doc_id").join(named, "centre").select("doc_id", "centre", "text", "centre_text")
    return full.mapInArrow(run, "doc_id long, centre long, similar boolean")


def _star_pairs(members: DataFrame) -> DataFrame:
    """Each document with the smallest one of every bucket it is in: doc_id, centre."""
    members = members.select("doc_id", F.explode("buckets").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
    found = members.join(centres.filter("centre < last").drop("last"), "bucket").filter("doc_id != centre")
    return found.select("doc_id", "centre").distinct()


def _grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members with the component that each is in so far."""
    groups = groups.select(F.col("node").alias("doc_id"), "component")
    return members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def _open_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that hold several components: bucket, doc_id, component, n_shingles, sketch."""
    placed = _grouped(members.select("doc_id", F.explode("buckets").alias("bucket")), groups)
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
    several = several.filter("low < high and size > 2").select("bucket")
    return placed.join(several, "bucket").join(members.select("doc_id", "n_shingles", "sketch"), "doc_id")


def _block_pairs(rows: DataFrame, group: str) -> DataFrame:
    """Pack each group's rows so that any two of them meet in one row of the result:
    same (whether this is one block, not two), rows (their other columns, with their block)."""
    sizes = rows.groupBy(group).agg(F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    placed = rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    packed = F.collect_list(F.struct("block", *[c for c in rows.columns if c != group]))
    packs = placed.groupBy(group, "block", "blocks").agg(packed.alias("rows"))
    meeting = packs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    ends = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    met = meeting.groupBy(group, *ends).agg(F.flatten(F.collect_list("rows")).alias("rows"))
    return met.select((F.col("low") == F.col("high")).alias("same"), "rows")


def _may_be_similar(block: np.ndarray, same: bool, component: np.ndarray, size: np.ndarray, sketch: np.ndarray, percent: int) -> np.ndarray:
    """For any two documents, whether they are of different components and may be similar.

    A similar pair agrees in about ``percent`` of its bins; six standard deviations
    less are let through.  Two documents of one block meet where it is alone.
    """
    sketch = np.ascontiguousarray(sketch).view(np.uint64)  # of signed numbers, the bits of the absolute value are counted
    unequal = np.zeros((len(size), len(size)), dtype=np.uint16)
    for word in range(PLANE_WORDS):
        planes = [sketch[:, k * PLANE_WORDS + word] for k in range(PLANES)]
        unequal += np.bitwise_count(reduce(np.bitwise_or, [plane[:, None] ^ plane for plane in planes]))
    bins, share = BANDS * BAND_ROWS, percent / 100
    near = unequal <= bins * (1 - share) + 6 * (bins * share * (1 - share)) ** 0.5
    near &= component[:, None] != component
    near &= 100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size)
    return near if same else near & (block[:, None] != block)


def _clouds(placed: DataFrame, percent: int) -> DataFrame:
    """Links (doc_id, centre) that join documents of a bucket which may be similar, directly or through others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends: list[list[np.ndarray]] = [[np.empty(0, np.int64)], [np.empty(0, np.int64)]]
            for same, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                columns = {f.name: rows.values.field(k) for k, f in enumerate(rows.values.type)}
                ids, block, component, size = (columns[c].to_numpy() for c in ("doc_id", "block", "component", "n_shingles"))
                sketch = columns["sketch"].flatten().to_numpy().reshape(len(ids), -1)
                near = _may_be_similar(block, same, component, size, sketch, percent)
                label = np.arange(len(ids))
                while True:  # each takes the lowest label next to it until none changes
                    lower = np.minimum(label, np.where(near, label, len(ids)).min(axis=1))
                    if (lower == label).all():
                        break
                    label = lower
                moved = label != np.arange(len(ids))
                ends[0].append(ids[moved])
                ends[1].append(ids[label[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(e)) for e in ends], ["doc_id", "centre"])

    return _block_pairs(placed, "bucket").mapInArrow(run, "doc_id long, centre long")


def _cloud_links(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of components (one, other) that a link joins, found by comparing the full shingle
    sets of all documents of a cloud.  Pairs that others link already are passed over."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, words in word_slices(batch.column(1), lower=True):
                doc, hashes = shingle_sets(words, width)
                cuts = pa.array(np.searchsorted(doc, np.arange(end - at + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0)[at:end], pa.ListArray.from_arrays(cuts, pa.array(hashes.view(np.int64)))], ["doc_id", "shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for same, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                columns = {f.name: rows.values.field(k) for k, f in enumerate(rows.values.type)}
                ids, block, component, size = (columns[c].to_numpy() for c in ("doc_id", "block", "component", "n_shingles"))
                hashes = columns["shingles"].flatten().to_numpy().view(np.uint64)
                found = np.split(hashes, np.cumsum(size)[:-1])
                sketch = sketches(signatures(np.repeat(np.arange(len(ids)), size), hashes, len(ids), BANDS * BAND_ROWS))
                near = np.triu(_may_be_similar(block, same, component, size, sketch, percent))
                part = component.copy()
                for i, j in zip(*np.nonzero(near)):
                    if part[i] == part[j]:
                        continue
                    both = len(np.intersect1d(found[i], found[j], assume_unique=True))
                    if 100 * both >= percent * (len(found[i]) + len(found[j]) - both):
                        links.append((component[i], component[j]))
                        part[part == part[j]] = part[i]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["one", "other"])

    found = texts.mapInArrow(sets, "doc_id long, shingles array<long>")
    return _block_pairs(members.join(found, "doc_id"), "cloud").mapInArrow(run, "one long, other long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar.

    Two documents are linked when 100 times the intersection of their sets is
    at least ``percent`` times the union.  Words are lower-cased (A-Z).
    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links), kept (whether that is the row's
    own).  Null and empty texts have no shingles and are linked with nothing,
    nor is a row without an id.
    """
    ship_code()
    staging = Staging(docs.sparkSession, "near-dedup")
    found = staging.save(_describe(docs, width), "signatures")
    usable = found.filter("n_shingles > 0 and doc_id is not null")
    same = ["digest_1", "digest_2", "n_shingles"]
    # Equal sets are linked outright, and one document stands for them from here on.
    sets = staging.save(usable.groupBy(same).agg(F.min("doc_id").alias("centre"), F.count("*").alias("copies")), "sets")
    links = usable.join(sets.filter("copies > 1"), same).select("doc_id", "centre").filter("doc_id != centre")
    members = usable.join(sets.select(F.col("centre").alias("doc_id")), "doc_id", "left_semi")
    pairs = staging.save(_star_pairs(members), "pairs")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    involved = pairs.select("doc_id").union(pairs.select("centre")).distinct()
    judged = _similar(pairs, texts.join(involved.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), width, percent)
    links = links.union(judged.filter("similar").select("doc_id", "centre"))
    groups = staging.save(connected_components(links, staging), "groups")
    # The centre may be unlike documents that are similar to each other.
    clouds = connected_components(_clouds(staging.save(_open_buckets(members, groups), "open"), percent), Staging(docs.sparkSession, "near-dedup"))
    clouds = staging.save(clouds.select(F.col("node").alias("doc_id"), F.col("component").alias("cloud")), "clouds")
    inside = _grouped(clouds.join(members.select("doc_id", "n_shingles"), "doc_id"), groups)
    texts = texts.join(clouds.select("doc_id").hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    new = staging.save(_cloud_links(inside, texts, width, percent), "new-links")
    component = F.coalesce("component", "doc_id")
    found = found.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", component)
    if not new.isEmpty():
        merged = connected_components(new, Staging(docs.sparkSession, "near-dedup")).toDF("component", "whole")
        found = found.join(merged, "component", "left").withColumn("component", F.coalesce("whole", "component"))
    return found.select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), F.col("component").eqNullSafe(F.col("doc_id")).alias("kept")
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates by four-word shingles in a folder's ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=4)
