"""Document quality by supervised subword embeddings.

Words and the character n-grams inside them are hashed to learned vectors;
a document is the average of its vectors, and a softmax layer turns that
into class probabilities.  Training is stochastic gradient descent in NumPy
on a bounded sample; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.llm.words import mix, split_words, slices, text_bytes
from eventlab.session import ship_code

BUCKETS = 1 << 16
GRAM_BYTES = (3, 4)
#: Most labelled documents, over all classes, that a model is fitted on.
FIT_DOCUMENTS = 3000


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and character n-grams, and the document of each.

    An n-gram may take in the white space before or after its word, never
    white space inside.  Any word that repeats the one before it has the same
    bucket, as stuttering tells more than the word does.
    """
    words = split_words(data, offsets)
    docs = words.docs()
    again = np.zeros(len(docs), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (docs[1:] == docs[:-1])
    found = [(np.where(again, np.uint64(0), words.hashes), docs)]
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    gap = np.isin(data, np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8))
    codes = np.where(gap, 32, data).astype(np.uint64)
    gaps = np.concatenate([[0], np.cumsum(gap)])
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for n in GRAM_BYTES:
        spots = len(data) - n + 1
        if spots <= 0:
            continue
        inside = (gaps[n - 1 : n - 1 + spots] == gaps[1 : 1 + spots]) & (doc[:spots] == doc[n - 1 :])
        gram = np.full(spots, n, dtype=np.uint64)
        for k in range(n):
            gram = gram << np.uint64(8) | codes[k : k + spots]
        found.append((mix(gram[inside]), doc[:spots][inside]))
    hashes, docs = (np.concatenate(x) for x in zip(*found))
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64), docs


@dataclass
class SubwordModel:
    vectors: np.ndarray  # one row per bucket
    output: np.ndarray  # vector to class scores
    bias: np.ndarray

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Class probabilities of the documents that ``offsets`` delimit."""
        buckets, docs = features(data, offsets)
        n = len(offsets) - 1
        count = np.maximum(np.bincount(docs, minlength=n), 1)
        # The average of the vectors, sent through the output layer, is the average of their scores.
        by_bucket = self.vectors @ self.output
        scores = [np.bincount(docs, by_bucket[buckets, c], n) / count + self.bias[c] for c in range(len(self.bias))]
        return softmax(np.stack(scores, axis=1))


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return raised / raised.sum(axis=axis, keepdims=True)


def train(
    documents: list[tuple[np.ndarray, np.ndarray]],
    classes: np.ndarray,
    n_classes: int = 2,
    size: int = 8,
    epochs: int = 5,
    rate: float = 4.0,
    batch: int = 16,
    seed: int = 0,
) -> SubwordModel:
    """Fit a model to documents given as (distinct buckets, their shares)."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size))
    output, bias = np.zeros((size, n_classes)), np.zeros(n_classes)
    steps, step = epochs * -(-len(documents) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(documents))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            buckets = np.concatenate([documents[i][0] for i in chosen])
            shares = np.concatenate([documents[i][1] for i in chosen])
            doc = np.repeat(np.arange(len(chosen)), [len(documents[i][0]) for i in chosen])
            used = vectors[buckets] * shares[:, None]
            hidden = np.stack([np.bincount(doc, used[:, k], len(chosen)) for k in range(size)], axis=1)
            error = softmax(hidden @ output + bias)
            error[np.arange(len(chosen)), classes[chosen]] -= 1
            now = rate * (1 - step / steps) / len(chosen)
            back = error @ output.T
            output -= now * hidden.T @ error
            bias -= now * error.sum(axis=0)
            # Each document moves a vector by its share; shares are small, so the vectors' rate is larger.
            np.subtract.at(vectors, buckets, 30 * now * back[doc] * shares[:, None])
            step += 1
    return SubwordModel(vectors, output, bias)


def fit_quality(labelled: DataFrame, limit: int = FIT_DOCUMENTS) -> SubwordModel | None:
    """Fit to rows (doc_id, text, quality 0 or 1); at most about ``limit``
    documents, chosen by a hash of id and text.  None without any labelled row."""
    ship_code()
    labelled = labelled.filter("quality in (0, 1)").select("doc_id", "text", F.col("quality").cast("int"))
    share = min(1.0, limit / max(1, labelled.count()))
    spot = F.pmod(F.xxhash64(F.lit("fit"), "doc_id", "text"), F.lit(1 << 20))
    sample = labelled.filter(spot < int(share * (1 << 20)) + (share == 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for d in range(len(offsets) - 1):
                buckets, counts = np.unique(features(data, offsets[d : d + 2])[0], return_counts=True)
                packed = [[buckets.astype(np.uint16).tobytes()], [(counts / max(1, counts.sum())).astype(np.float32).tobytes()]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[d : d + 1], pa.array(packed[0]), pa.array(packed[1]), batch.column(2)[d : d + 1]],
                    ["doc_id", "buckets", "shares", "quality"],
                )

    rows = sample.mapInArrow(run, "doc_id long, buckets binary, shares binary, quality int").collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    if not rows:
        return None
    documents = [
        (np.frombuffer(r["buckets"], dtype=np.uint16).astype(np.int64), np.frombuffer(r["shares"], dtype=np.float32))
        for r in rows
    ]
    return train(documents, np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, model: SubwordModel | None) -> DataFrame:
    """The probability of good quality for every text: doc_id, score.  Null
    texts count as empty; without a model every score is 0.5."""
    ship_code()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            scores = np.full(len(offsets) - 1, 0.5)
            for at, end in slices(offsets) if shared.value else ():
                scores[at:end] = shared.value.probabilities(data, offsets[at : end + 1])[:, 1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def fold(doc_id, folds: int):
    """A stable fold number of a document."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document in a folder's ``documents``, learned from two
    thirds of ``labels``; the other third is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = fit_quality(docs.join(labels.filter(fold(F.col("doc_id"), 3) != 1), "doc_id"))
    return score_quality(docs, model).select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
