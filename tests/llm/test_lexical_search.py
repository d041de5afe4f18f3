"""Lexical search against scores computed one by one on made-up texts."""

import math
import random
import re
from collections import Counter

from eventlab.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, most):
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * k + 1))) for t, k in holding.items()}
    expected = {}
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            scores += [(-score, i is None, i or 0)] * (score > 0)
        for rank, (score, missing, i) in enumerate(sorted(scores)[:most], 1):
            expected[item, rank] = (None if missing else i, -score)
    return expected


def found(df):
    return {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in df.collect()}


def test_made_up_texts(spark, monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices("abÉ9c", k=rng.randint(1, 3))) for _ in range(80)]
    weights = [1 / (k + 1) for k in range(80)]
    text = lambda n: rng.choice([" ", ", ", "\n_"]).join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(700)]
    docs += [(700 + i, docs[5][1]) for i in range(90)] + [(900, None), (901, ""), (902, "?!"), (None, docs[5][1]), (3, docs[4][1]), (903, "b " * 30_000)]
    items = [(k, text(rng.randint(1, 12))) for k in range(20)] + [(20, docs[5][1]), (21, None), (22, "zzz"), (None, "a b")]
    tables = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, terms int"), spark.createDataFrame(items, "item_id int, text string")
    for most in (7, 50):
        assert found(lexical_search.rank_documents(*tables, most)) == brute(docs, items, most)
    monkeypatch.setattr(lexical_search, "ITEMS", 9)
    assert found(lexical_search.rank_documents(*tables)) == brute(docs, items, 50)


def test_treap_finds_what_a_full_scan_finds():
    import numpy as np

    rng = np.random.default_rng(1)
    entries = np.unique(rng.integers(0, 300 * 5000, 40_000))
    rows, docs, impacts = entries % 300, entries // 300, rng.integers(1, 50, len(entries))
    treap = lexical_search.ImpactTreap(rows, docs, impacts)
    for _ in range(30):
        wanted, weights = rng.choice(300, 6, replace=False), rng.integers(0, 9, 6)
        scores = np.zeros(5000, dtype=np.int64)
        for row, weight in zip(wanted, weights):
            scores[docs[rows == row]] += weight * impacts[rows == row]
        best = lexical_search.BestDocuments(20)
        treap.search(wanted, weights, best, np.arange(5120))
        expected = [i for i in np.lexsort((np.arange(5000), -scores))[:20] if scores[i]]
        assert best.ids.tolist() == expected and best.scores.tolist() == scores[expected].tolist()


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for d, i in ((docs, items), (some, items), (docs, some.withColumnRenamed("doc_id", "item_id"))):
        assert lexical_search.rank_documents(d, i).count() == 0
