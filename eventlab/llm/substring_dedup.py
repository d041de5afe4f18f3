"""Remove long passages that repeat across documents, by level-wise doubling.

A passage of ``width`` words can only repeat where its halves do.  So the
first level looks for repeated runs of ``width / 2`` words, and only windows
that hold one are extended to the full width and compared again.  On the
first level each window is represented by the smallest hash among its
half-width runs: equal windows share it, and neighbouring windows mostly do,
so about one word in thirteen is compared instead of every one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.llm.staging import Staging
from eventlab.llm.words import WordSlice, mix, sliding_min, word_slices
from eventlab.session import ship_code


def window_anchors(words: WordSlice, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every window of ``width`` words.  The anchor
    is the smallest hash among the window's runs of half the width."""
    first, hashes = words.windows(width)
    if not len(first):
        return first, hashes, hashes
    half = width // 2
    starts, runs = words.windows(half)
    at_word = np.full(len(words.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    at_word[starts] = runs
    return first, hashes, sliding_min(at_word, width - half + 1)[first]


def _runs(docs: np.ndarray, first: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Where each stretch of neighbouring windows with one anchor begins."""
    new = np.ones(len(first), dtype=bool)
    new[1:] = (docs[1:] != docs[:-1]) | (anchors[1:] != anchors[:-1]) | (first[1:] != first[:-1] + 1)
    return np.flatnonzero(new)


def _half_width_level(docs: DataFrame, width: int) -> DataFrame:
    """The anchors of each document: anchor, doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, words in word_slices(batch.column(1)):
                first, _, anchors = window_anchors(words, width)
                doc = words.docs()[first]
                starts = _runs(doc, first, anchors)
                ids = batch.column(0).take(pa.array(at + doc[starts]))
                yield pa.RecordBatch.from_arrays([pa.array(anchors[starts].view(np.int64)), ids], ["anchor", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(run, "anchor long, doc_id long")


def _full_width_level(docs: DataFrame, width: int) -> DataFrame:
    """Windows around repeated anchors, in runs: anchor, content (hash of the run's
    windows), doc_id, start (first word), windows (hashes).  Input: doc_id,
    text, anchors (the repeated ones that the document has)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            for at, end, words in word_slices(batch.column(1)):
                first, hashes, anchors = window_anchors(words, width)
                doc = words.docs()[first]
                part = lists.slice(at, end - at)
                wanted = part.flatten().to_numpy().view(np.uint64)
                owner = np.repeat(np.arange(end - at), part.value_lengths().to_numpy())
                salted = mix(anchors + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                chosen = np.isin(salted, mix(wanted + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
                first, hashes, anchors, doc = first[chosen], hashes[chosen], anchors[chosen], doc[chosen]
                starts = _runs(doc, first, anchors)
                if not len(starts):
                    continue
                sums = np.add.reduceat(mix(hashes * np.uint64(3) + (first - np.repeat(first[starts], np.diff([*starts, len(first)]))).astype(np.uint64)), starts)
                windows = pa.ListArray.from_arrays(pa.array([*starts, len(first)], pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchors[starts].view(np.int64)),
                        pa.array(sums.view(np.int64)),
                        batch.column(0).take(pa.array(at + doc[starts])),
                        pa.array((first[starts] - words.bounds[doc[starts]]).astype(np.int32)),
                        windows,
                    ],
                    ["anchor", "content", "doc_id", "start", "windows"],
                )

    return docs.mapInArrow(run, "anchor long, content long, doc_id long, start int, windows array<long>")


def _cut(docs: DataFrame, width: int) -> DataFrame:
    """Take out the words of every listed window.  Input: doc_id, text, starts, lengths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, starts, lengths in zip(*(batch.column(k) for k in (1, 2, 3))):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    begin = np.minimum(starts.values.to_numpy(), len(words))
                    np.add.at(change, begin, 1)
                    np.add.at(change, np.minimum(begin + lengths.values.to_numpy() + width - 1, len(words)), -1)
                    words = list(compress(words, np.cumsum(change[:-1]) == 0))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return docs.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove each word covered by a window of ``width`` words that also starts in
    a document with a smaller doc_id.  ``width`` is even.

    Words are separated by white space and compared unchanged; windows are
    judged on the input, not on what is left.  Returns one row per input row:
    doc_id, n_words, n_removed, kept_text (the remaining words joined by one
    space).  A null text has no words.  Repeated rows of one doc_id are one
    document; a row without an id is neither searched nor changed.
    """
    ship_code()
    staging = Staging(docs.sparkSession, "substring-dedup")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    anchors = staging.save(_half_width_level(docs.filter("doc_id is not null"), width), "anchors")
    repeated = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b")
    wanted = anchors.join(repeated.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    runs = staging.save(_full_width_level(docs.join(wanted, "doc_id").select("doc_id", "text", "anchors"), width), "runs")
    # Runs that an earlier document holds as a whole are settled without looking at their windows.
    firsts = staging.save(runs.groupBy("anchor", "content").agg(F.min("doc_id").alias("first_id")), "firsts")
    mixed = firsts.groupBy("anchor").agg(F.count("*").alias("contents")).filter("contents > 1").select("anchor")
    judged = runs.join(firsts, ["anchor", "content"])
    whole = judged.filter("first_id < doc_id").select("doc_id", "start", F.size("windows").alias("length"))
    open_ = judged.filter("first_id = doc_id").join(mixed, "anchor", "left_semi")
    single = open_.select("doc_id", "start", F.posexplode("windows").alias("nth", "window"))
    single = staging.save(single.select("window", "doc_id", (F.col("start") + F.col("nth")).alias("start")), "windows")
    earlier = single.groupBy("window").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b")
    later = single.join(earlier, "window").filter("a < doc_id").select("doc_id", "start", F.lit(1).alias("length"))
    spans = whole.union(later).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    spans = staging.save(spans.select("doc_id", "spans.start", "spans.length"), "spans")
    return _cut(docs.join(spans, "doc_id", "left").select("doc_id", "text", "start", "length"), width)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated 50-word passages removed from a folder's ``documents``."""
    found = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
