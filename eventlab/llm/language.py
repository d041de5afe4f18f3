"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in both directions, labels every byte position with
a distribution over languages, and a document gets the mean over all its
positions.  Texts are read whole, in stretches of ``STRETCH`` bytes that run
side by side.  Training is backpropagation through time in NumPy, on a
bounded number of stretches for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.llm.quality import fold, softmax
from eventlab.llm.words import slices, text_bytes
from eventlab.session import ship_code

UNDETERMINED = "und"
STRETCH = 64
HIDDEN = 8
#: Stretches that are read at the same time: few enough for their states to stay in the cache.
ABREAST = 1024
#: Documents per language, and stretches from anywhere in each, that a model is fitted on.
FIT_DOCUMENTS = 400
FIT_STRETCHES = 8
_PAD = 256


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_direction(rng: np.random.Generator, hidden: int) -> dict[str, np.ndarray]:
    """Weights of one reading direction: gates are update, reset, candidate."""
    return {
        "byte": rng.normal(0, 0.3, (257, 3 * hidden)).astype(np.float32),
        "gates": rng.normal(0, hidden**-0.5, (hidden, 2 * hidden)).astype(np.float32),
        "state": rng.normal(0, hidden**-0.5, (hidden, hidden)).astype(np.float32),
    }


def read_stretches(w: dict[str, np.ndarray], codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each step, indexed by step, hidden unit and stretch; ``codes``
    has a row per step, a column per stretch.

    Stretches lie side by side in memory, so that every operation runs over long rows.
    """
    hidden = w["state"].shape[0]
    by_byte, by_gate, by_state = (np.ascontiguousarray(w[k].T) for k in ("byte", "gates", "state"))
    h = np.zeros((hidden, codes.shape[1]), dtype=np.float32)
    states = np.empty((len(codes), *h.shape), dtype=np.float32)
    for t, now in enumerate(codes):
        x = np.take(by_byte, now, axis=1)
        gates = _sigmoid(x[: 2 * hidden] + by_gate @ h)
        z, r = gates[:hidden], gates[hidden:]
        candidate = np.tanh(x[2 * hidden :] + by_state @ (r * h))
        if keep is not None:
            keep.append((h.T, z.T, r.T, candidate.T))
        h = np.add(h, z * (candidate - h), out=states[t])
    return states


def _back(w: dict[str, np.ndarray], codes: np.ndarray, kept: list, error: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of one direction's weights, from the error of each state."""
    hidden = w["state"].shape[0]
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    inputs = np.empty((*codes.shape, 3 * hidden), dtype=np.float32)
    later = np.zeros_like(error[0])
    for t in range(len(codes) - 1, -1, -1):
        h, z, r, candidate = kept[t]
        d = error[t] + later
        d_candidate = d * z * (1 - candidate**2)
        d_reset_state = d_candidate @ w["state"].T
        d_gates = np.concatenate([d * (candidate - h) * z * (1 - z), d_reset_state * h * r * (1 - r)], axis=1)
        grad["state"] += (r * h).T @ d_candidate
        grad["gates"] += h.T @ d_gates
        inputs[t] = np.concatenate([d_gates, d_candidate], axis=1)
        later = d * (1 - z) + d_reset_state * r + d_gates @ w["gates"].T
    flat, by = codes.ravel(), inputs.reshape(-1, 3 * hidden)
    for k in range(3 * hidden):
        grad["byte"][:, k] = np.bincount(flat, by[:, k], 257)
    return grad


@dataclass
class ByteReader:
    languages: list[str]
    forward: dict[str, np.ndarray]
    backward: dict[str, np.ndarray]
    output: dict[str, np.ndarray]

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities at every position, indexed by step, language and stretch."""
        ahead = read_stretches(self.forward, codes)
        behind = read_stretches(self.backward, codes[::-1])[::-1]
        ahead_w, behind_w = np.split(self.output["w"].T, 2, axis=1)
        return softmax(ahead_w @ ahead + behind_w @ behind + self.output["b"][:, None], axis=1)

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean language probabilities of the documents that ``offsets`` delimit."""
        codes, doc = stretches(data, offsets)
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        for at in range(0, len(doc), ABREAST):
            part = np.ascontiguousarray(codes[at : at + ABREAST].T)
            found = (self.positions(part) * (part != _PAD)[:, None]).sum(axis=0)
            for c, values in enumerate(found):
                total[:, c] += np.bincount(doc[at : at + ABREAST], values, len(total))
        return total / np.maximum(np.diff(offsets), 1)[:, None]


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut documents into rows of ``STRETCH`` byte codes, the last one padded; and
    each row's document."""
    sizes = np.diff(offsets)
    rows = -(-sizes // STRETCH)
    doc = np.repeat(np.arange(len(sizes)), rows)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(rows) - rows, rows)
    spots = (offsets[:-1][doc] + nth * STRETCH)[:, None] + np.arange(STRETCH)
    inside = spots < offsets[1:][doc][:, None]
    return np.where(inside, data[np.minimum(spots, max(0, len(data) - 1))], _PAD) if len(doc) else spots, doc


def train(
    codes: np.ndarray, classes: np.ndarray, languages: list[str], steps: int = 300, batch: int = 256, rate: float = 0.02, seed: int = 0
) -> ByteReader:
    """Fit a reader to stretches (a row each) and the language number of each."""
    rng = np.random.default_rng(seed)
    n = len(languages)
    output = {"w": np.zeros((2 * HIDDEN, n), dtype=np.float32), "b": np.zeros(n, dtype=np.float32)}
    model = ByteReader(languages, new_direction(rng, HIDDEN), new_direction(rng, HIDDEN), output)
    parts = (model.forward, model.backward, model.output)
    moments = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()} for w in parts]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(codes), batch)
        x, y = codes[chosen].T, classes[chosen]
        kept_ahead, kept_behind = [], []
        ahead = read_stretches(model.forward, x, kept_ahead)
        behind = read_stretches(model.backward, x[::-1], kept_behind)[::-1]
        states = np.concatenate([ahead, behind], axis=1).transpose(0, 2, 1)
        error = softmax(states @ output["w"] + output["b"])
        error[:, np.arange(batch), y] -= 1
        error *= ((x != _PAD) / max(1, (x != _PAD).sum()))[..., None]
        back = (error @ output["w"].T).astype(np.float32)
        grads = (
            _back(model.forward, x, kept_ahead, back[..., :HIDDEN]),
            _back(model.backward, x[::-1], kept_behind, back[::-1, :, HIDDEN:]),
            {"w": np.einsum("tbh,tbc->hc", states, error), "b": error.sum(axis=(0, 1))},
        )
        now = rate * (1 - step / (steps + 1))
        for w, grad, moment in zip(parts, grads, moments):
            for k in w:
                first, second = moment[k]
                first += 0.1 * (grad[k] - first)
                second += 0.01 * (grad[k] ** 2 - second)
                scale = np.sqrt(second / (1 - 0.99**step)) + 1e-8
                w[k] -= (now * first / (1 - 0.9**step) / scale).astype(np.float32)
    return model


def fit_language(labelled: DataFrame) -> ByteReader | None:
    """Fit to rows (doc_id, text, lang).  Every language with a text takes part,
    with about ``FIT_DOCUMENTS`` documents chosen by a hash of id and text and
    ``FIT_STRETCHES`` stretches spread over each.  None without labelled text."""
    ship_code()
    labelled = labelled.filter("lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    spark = labelled.sparkSession
    shares = spark.createDataFrame([(k, FIT_DOCUMENTS / n) for k, n in counts.items()], "lang string, share double")
    spot = F.pmod(F.xxhash64(F.lit("fit"), "doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(F.broadcast(shares), "lang")  # one row per language
    sample = sample.filter(spot < F.col("share")).select("doc_id", "text", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            found = []
            for d in range(len(offsets) - 1):
                rows = stretches(data, offsets[d : d + 2])[0]
                even = np.unique(np.linspace(0, len(rows) - 1, FIT_STRETCHES).astype(int))
                found.append(rows[even].astype(np.int16).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), batch.column(2)], ["doc_id", "codes", "lang"])

    rows = sample.mapInArrow(run, "doc_id long, codes binary, lang string").collect()
    if not rows:  # few documents, none of them chosen
        return None
    rows.sort(key=lambda r: (r["lang"], r["doc_id"] or 0, r["codes"]))
    languages = sorted({r["lang"] for r in rows})
    codes = [np.frombuffer(r["codes"], dtype=np.int16).reshape(-1, STRETCH).astype(np.int64) for r in rows]
    classes = np.repeat([languages.index(r["lang"]) for r in rows], [len(x) for x in codes])
    return train(np.concatenate(codes), classes, languages)


def identify_language(docs: DataFrame, model: ByteReader | None) -> DataFrame:
    """The language of every text: doc_id, lang_pred, score (its mean probability).

    A text that is null or has no letter is ``und`` with score 0.  Without a
    model, the language of every other text is null, also with score 0.
    """
    ship_code()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            best, scores = np.full(len(offsets) - 1, -1), np.zeros(len(offsets) - 1)
            for at, end in slices(offsets) if reader else ():
                found = reader.documents(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
                best[at:end], scores[at:end] = found.argmax(axis=1), np.minimum(found.max(axis=1), 1)
            lettered = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            languages = reader.languages if reader else [None]
            names = [languages[k] if known else UNDETERMINED for k, known in zip(best, lettered)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.where(lettered, scores, 0.0))],
                ["doc_id", "lang_pred", "score"],
            )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), lettered.alias("lettered")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document in a folder's ``documents``, learned from two
    thirds of them; the other third is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    return identify_language(docs, fit_language(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
