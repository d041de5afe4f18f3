"""Deduplication operators against brute-force versions on small invented texts."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlab.llm import embedding_join, exact_dedup, near_dedup, substring_dedup
from eventlab.llm.components import connected_components
from eventlab.llm.staging import Staging

SCHEMA = "doc_id long, text string, digest string"  # the last column clashes with an internal name


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], SCHEMA)


def invented(seed=1, n=60, width=90):
    """Made-up texts with copies, altered copies, a shared passage and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 4)))
    passage = [word() for _ in range(60)]
    texts = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(1, width))]
        if i % 4 == 1:
            words = texts[rng.randrange(len(texts))][1].split() or words
            if i % 8 == 1:
                words = [w if rng.random() > 0.02 else "new" for w in words]
        if i % 5 == 2:
            words = words[:9] + passage + words[9:]
        texts.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    return texts + [(n, None), (n + 1, ""), (n + 2, " \t"), (n + 3, "word " * 20_000)]


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_exact_copies(spark):
    texts = invented()
    got = {r["doc_id"]: r for r in exact_dedup.deduplicate(table(spark, texts)).collect()}
    groups = {}
    for i, t in texts:
        groups.setdefault("".join((t or "").split()), []).append((-len(t or ""), i))
    for key, rows in groups.items():
        for _, i in rows:
            r = got[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (min(rows)[1], len(rows), i == min(rows)[1])
            assert r["text_sha256"] == hashlib.sha256(key.encode()).hexdigest()


def test_index_remembers_earlier_batches(spark):
    place = f"{Staging(spark, 'test').root}/index"
    index = exact_dedup.DigestIndex(spark, place, buckets=4)
    exact_dedup.deduplicate(table(spark, [(5, "a b"), (6, "c")]), index)
    spark.sql(f"DROP TABLE {index.name}")  # as in a new session, which knows only the folder
    reopened = exact_dedup.DigestIndex(spark, place, buckets=8)
    assert reopened.buckets == 4
    got = {r["doc_id"]: r["keep_id"] for r in exact_dedup.deduplicate(table(spark, [(1, "ab"), (2, "d")]), reopened).collect()}
    assert got == {1: 5, 2: 2}
    assert reopened.table().count() == 3


def test_index_has_one_file_for_each_bucket(spark):
    index = exact_dedup.DigestIndex(spark, f"{Staging(spark, 'test').root}/index", buckets=5)
    texts = spark.range(0, 2000, 1, 23).select(F.sha2(F.col("id").cast("string"), 256).alias("digest"), F.col("id").alias("keep_id"))
    index.append_new(texts)
    assert index.table().count() == 2000 and len(index.table().inputFiles()) == 5


def test_one_row_of_each_text_stays(spark):
    docs = table(spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "")])
    kept = exact_dedup.distinct_documents(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
    assert kept.columns == docs.columns


@pytest.mark.parametrize("width", [4, 5])
def test_near_copies(spark, width):
    texts = invented(seed=width)
    sets = {}
    for i, t in texts:
        words = (t or "").split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, linked)
    got = near_dedup.near_duplicates(table(spark, texts), width).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_large_group_of_edited_copies(spark):
    """Copies of one made-up text, each with its own edits, are mostly just too unlike each other."""
    rng = random.Random(5)
    base = [f"w{k}" for k in range(203)]
    texts = []
    for i in range(600):
        edited = set(rng.sample(range(203), rng.choice([4, 5, 6])))
        texts.append((i, " ".join(f"x{i}" if k in edited else w for k, w in enumerate(base))))
    sets = [{tuple(t.split()[k : k + 4]) for k in range(200)} for _, t in texts]
    close = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    linked = [(i, j) for i in range(600) for j in range(i + 1, 600) if close(sets[i], sets[j])]
    expected = components(range(600), linked)
    assert 50 < sum(expected[i] != i for i in expected) < 550
    got = near_dedup.near_duplicates(table(spark, texts), width=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == expected


def test_repeated_passages(spark):
    texts, width = invented(seed=9), 50
    first = {}
    for i, t in texts:
        words = (t or "").split()
        for k in range(len(words) - width + 1):
            first.setdefault(tuple(words[k : k + width]), i)
    got = {r["doc_id"]: r for r in substring_dedup.remove_repeated_passages(table(spark, texts), width).collect()}
    removed = 0
    for i, t in texts:
        words = (t or "").split()
        gone = {k + j for k in range(len(words) - width + 1) if first[tuple(words[k : k + width])] < i for j in range(width)}
        removed += len(gone)
        assert got[i]["kept_text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))
    assert removed


def test_similar_embeddings(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 8))
    vectors = [(i, (base[i % 12] + rng.normal(size=8) * 0.25).tolist()) for i in range(150)]
    odd = [(150, None), (151, [0.0] * 8), (152, [1.0, None] + [0.0] * 6), (153, [float("nan")] + [1.0] * 7), (154, [])]
    rows = np.array([v for _, v in vectors])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    close = rows @ rows.T >= 0.9
    expected = components(range(150), [(int(a), int(b)) for a, b in zip(*np.nonzero(close))])
    got = embedding_join.similar_embeddings(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")).collect()
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got}
    assert got == {i: (int(close[i].sum()) - 1, expected[i]) for i in range(150)} | {i: (0, i) for i, _ in odd}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Staging(spark, "test")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_empty_tables(spark):
    docs, vectors = table(spark, []), spark.createDataFrame([], "vec_id long, embedding array<float>")
    for found in (
        exact_dedup.distinct_documents(docs),
        near_dedup.near_duplicates(docs),
        substring_dedup.remove_repeated_passages(docs),
        embedding_join.similar_embeddings(vectors),
    ):
        assert found.count() == 0
