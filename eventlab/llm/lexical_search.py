"""Ranked lexical search in a K2-treap over the grid of terms and documents.

Each block of documents becomes a quadtree whose cells hold the greatest impact
that any of their terms has in any of their documents; empty cells are not
stored.  An item follows the paths of its terms' rows all at once: the range of
documents with the greatest possible score is halved next, and the search ends
when no range can beat the documents found.  Every score is exact, in integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlab.llm.staging import Staging
from eventlab.llm.words import NOT_IN_TERMS, split_words, text_bytes, word_slices
from eventlab.session import ship_code

#: Items searched in one pass over the documents.
ITEMS = 5000
#: Neighbouring documents that share a column of the grid.
COLUMN = 64
#: Documents and grid entries in one treap, which bound a worker's memory.
BLOCK_DOCUMENTS, BLOCK_ENTRIES = 1 << 16, 1 << 21
#: Stands for a missing doc_id, which comes last among equal scores.
NO_ID = np.iinfo(np.int64).max


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero before every bit of 32-bit numbers."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


class ImpactTreap:
    """The grid of one block.  On every level, node 0 is the empty one."""

    def __init__(self, rows: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        """Entries of the grid, at least one; documents are numbered from 0."""
        columns = documents // COLUMN
        codes = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(codes, kind="stable")
        codes, self.places, self.impacts = codes[order], (documents % COLUMN)[order], impacts[order]
        first = _firsts(codes)
        self.starts = np.concatenate([[0], first])
        self.counts = np.concatenate([[0], np.diff(np.append(first, len(codes)))])
        codes, maxima = codes[first], np.maximum.reduceat(self.impacts, first)
        self.maxima, self.children = [np.concatenate([[0], maxima])], [np.zeros(0, dtype=np.int64)]
        self.height = max(int(rows.max()), int(columns.max())).bit_length()
        for _ in range(self.height):
            above = codes >> np.uint64(2)
            first = _firsts(above)
            children = np.zeros(4 * (len(first) + 1), dtype=np.int64)
            parents = np.repeat(np.arange(1, len(first) + 1), np.diff(np.append(first, len(above))))
            children[4 * parents + (codes & np.uint64(3)).astype(np.int64)] = np.arange(1, len(codes) + 1)
            codes, maxima = above[first], np.maximum.reduceat(maxima, first)
            self.children.append(children)
            self.maxima.append(np.concatenate([[0], maxima]))

    def search(self, rows: np.ndarray, weights: np.ndarray, best: BestDocuments, doc_ids: np.ndarray) -> None:
        """Offer every document that may be among the best for terms with these rows and weights."""
        halves = [2 * (rows >> level & 1) for level in range(self.height)]
        nodes = np.ones(len(rows), dtype=np.int64)
        waiting = [(-int(weights @ self.maxima[-1][nodes]), 0, self.height, nodes)]
        while waiting:
            bound, column, level, nodes = heapq.heappop(waiting)
            if -bound < best.least:
                break
            if not level:
                scores = self._scores(nodes, weights)
                good = np.flatnonzero(scores >= best.least)
                best.offer(scores[good], doc_ids[column * COLUMN + good])
                continue
            level -= 1
            quarters = 4 * nodes + halves[level]
            for side in (0, 1):
                below = self.children[level + 1][quarters + side]
                most = int(weights @ self.maxima[level][below])
                if most >= best.least:
                    heapq.heappush(waiting, (-most, 2 * column + side, level, below))

    def _scores(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of the documents of one column; sums stay far below 2^53, so doubles hold them exactly."""
        counts = self.counts[cells]
        ends = np.cumsum(counts)
        spots = np.arange(ends[-1]) + np.repeat(self.starts[cells] - ends + counts, counts)
        parts = self.impacts[spots] * np.repeat(weights, counts)
        return np.bincount(self.places[spots], parts, COLUMN).astype(np.int64)


class BestDocuments:
    """The highest scores met so far, equal ones by ascending id."""

    def __init__(self, most: int):
        self.most, self.least = most, 1
        self.scores, self.ids = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.most]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.most:
            self.least = max(1, int(self.scores[-1]))


def _term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Documents that have terms: doc_id, n_terms, and number and count of each of the given ones."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch in batches:
            for at, end, words in word_slices(batch.column(1), lower=True, separator=NOT_IN_TERMS):
                found = np.searchsorted(terms, words.hashes)
                found[found == len(terms)] = 0
                known = terms[found] == words.hashes if len(terms) else np.zeros(len(found), dtype=bool)
                entries, counts = np.unique(words.docs()[known] * len(terms) + found[known], return_counts=True)
                n_terms = np.diff(words.bounds)
                cuts = pa.array(np.searchsorted(entries, np.arange(end - at + 1) * len(terms)), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (entries % max(1, len(terms)), counts)]
                found = pa.RecordBatch.from_arrays([batch.column(0)[at:end], pa.array(n_terms), *lists], names)
                yield found.filter(pa.array(n_terms > 0))

    names = ["doc_id", "n_terms", "terms", "counts"]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _search_blocks(found: DataFrame, items: list[np.ndarray], weights: np.ndarray, documents: int, total: int, most: int) -> DataFrame:
    """The best documents of each task's share for every item: item (its number), doc_id, score."""
    # Terms of like frequency become neighbours in the grid, so that their maxima are alike.
    row_of = np.argsort(np.argsort(weights, kind="stable"), kind="stable")
    shared = found.sparkSession.sparkContext.broadcast((items, weights, row_of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, row_of = shared.value
        best = [BestDocuments(most) for _ in items]

        def search(block: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(block).combine_chunks()
            terms, counts = (rows.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            if not len(terms):
                return
            sizes = rows.column("terms").combine_chunks().value_lengths().to_numpy()
            length = 50 + 50 * rows.column("n_terms").to_numpy() * documents // total
            doc = np.repeat(np.arange(len(sizes)), sizes)
            treap = ImpactTreap(row_of[terms], doc, 1_000_000_000 * counts // (1000 * counts + 20 * length[doc]))
            ids = rows.column("doc_id").fill_null(NO_ID).to_numpy()
            for item, found in zip(items, best):
                treap.search(row_of[item], weights[item], found, ids)

        block, entries, documents_held = [], 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, COLUMN):
                part = batch.slice(at, COLUMN)
                block.append(part)
                entries += len(part.column(2).flatten())
                documents_held += part.num_rows
                if entries > BLOCK_ENTRIES or documents_held > BLOCK_DOCUMENTS:
                    search(block)
                    block, entries, documents_held = [], 0, 0
        if block:
            search(block)
        for number, found in enumerate(best):
            ids = pa.array(found.ids, mask=found.ids == NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), ids, pa.array(found.scores)], ["item", "doc_id", "score"])

    return found.mapInArrow(run, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` documents (doc_id, text) that match each item (item_id, text) best.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
    only A-Z are lower-cased.  A document's score sums, over the item's different
    terms, the term's rarity times a share that grows with its count and shrinks
    with the document's length.  Returns item_id, rank (from 1, unique), doc_id,
    score; equal scores by ascending doc_id, a missing one last.  Null and empty
    texts have no terms.  Rows with one item_id are one item with the terms of all;
    rows with one doc_id are ranked each on their own.  Items go through in blocks,
    one pass over the documents each, so only a block of them is ever on the driver.
    """
    ship_code()
    staging = Staging(docs.sparkSession, "lexical-search")
    items = staging.save(items.select("item_id", F.col("text").cast("string").alias("text")), "items")
    blocks = max(1, math.ceil(items.count() / ITEMS))
    found = [_rank(docs, items.filter(F.pmod(F.hash("item_id"), F.lit(blocks)) == k), most, staging, k) for k in range(blocks)]
    return reduce(DataFrame.union, found)


def _rank(docs: DataFrame, items: DataFrame, most: int, staging: Staging, block: int) -> DataFrame:
    """As ``rank_documents``, for one block of items."""
    terms: dict = {}
    for r in items.collect():
        data, offsets = text_bytes(pa.array([r["text"]], pa.string()))
        terms.setdefault(r["item_id"], []).append(split_words(data, offsets, lower=True, separator=NOT_IN_TERMS).hashes)
    wanted = [np.unique(np.concatenate(hashes)) for hashes in terms.values()]
    known = np.unique(np.concatenate([*wanted, np.empty(0, dtype=np.uint64)]))
    found = staging.save(_term_counts(docs, known), f"terms-{block}")
    documents, total = found.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(known), dtype=np.int64)
    for r in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)
    # An item without terms matches nothing.
    named = [(name, np.searchsorted(known, hashes)) for name, hashes in zip(terms, wanted) if len(hashes)]
    best = _search_blocks(found, [rows for _, rows in named], weights, documents, total, most)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    names = docs.sparkSession.createDataFrame([(k, name) for k, (name, _) in enumerate(named)], f"item long, item_id {dict(items.dtypes)['item_id']}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best ``documents`` for each ``benchmark`` item of a folder."""
    return rank_documents(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
