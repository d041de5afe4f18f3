"""Models, mixing, tokens and shards: held-out accuracy, exact round trips, laws."""

import math
import os
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from eventlab.llm import bpe, language, mixing, perplexity, quality, sharding

# Made up for these tests: odd texts that every operator has to take.
ODD = [(1, None), (2, ""), (3, " \n "), (4, "12 !?"), (5, "a" * 50_000), (6, "The end's  here.\n\nÉté 2.")]


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_tokens_match_the_public_library(spark, sf_tiny):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    docs = documents(spark, sf_tiny).select("doc_id", "text").union(spark.createDataFrame([(-i, t) for i, t in ODD], "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in bpe.decode_documents(bpe.encode_documents(docs, path), path).collect():
        assert r["ids"] == known.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["decoded"]).decode() == texts[r["doc_id"]]


def test_appending_extends_the_prefix_table():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    encoder, last = bpe.PrefixEncoder(ranks), []
    encoder.extend_prefixes(b" inter", last)
    encoder.extend_prefixes(b" internationally", last)
    whole = []
    encoder.extend_prefixes(b" internationally", whole)
    assert last == whole


def test_quality_on_held_out_documents(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    rows = quality.quality_report(spark, sf_small).join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
    assert quality.score_quality(spark.createDataFrame(ODD, "doc_id long, text string"), None).count() == len(ODD)


def test_language_on_held_out_documents(spark, sf_small):
    rows = language.language_report(spark, sf_small).join(documents(spark, sf_small), "doc_id").filter("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95
    model = language.fit_language(documents(spark, sf_small))
    found = language.identify_language(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert {r["doc_id"] for r in found if r["lang_pred"] == "und"} == {1, 2, 3, 4}


def test_languages_are_learned_without_ids(spark, sf_small):
    docs = documents(spark, sf_small).withColumn("doc_id", F.lit(None).cast("long"))
    known = {r["lang"] for r in docs.filter("lang is not null").select("lang").distinct().collect()}
    assert set(language.fit_language(docs).languages) == known


def kneser_ney(texts):
    """log10 probability of a token list by plain dictionaries: interpolated modified
    Kneser-Ney over three words, lower orders counting different words before."""
    marked = [["<s>", "<s>", *t] for t in texts]
    triples = Counter(tuple(t[i - 2 : i + 1]) for t in marked for i in range(2, len(t)))
    pairs = Counter(t[1:] for t in triples)
    singles = Counter(t[1:] for t in pairs)
    orders = [(c, perplexity.discounts([sum(n == k for n in c.values()) for k in (1, 2, 3, 4)])) for c in (singles, pairs, triples)]
    vocabulary = len(singles)

    def chance(run):
        if not run:
            return 1 / (vocabulary + 1)
        counts, take = orders[len(run) - 1]
        after = [n for r, n in counts.items() if r[:-1] == run[:-1]]
        if not after:
            return chance(run[1:])
        freed = sum(take[min(n, 3)] for n in after)
        n = counts[run]
        return (n - take[min(n, 3)] + freed * chance(run[1:])) / sum(after)

    def score(tokens):
        t = ["<s>", "<s>", *tokens]
        return sum(math.log10(chance(tuple(t[i - 2 : i + 1]))) for i in range(2, len(t)))

    return score


@pytest.mark.parametrize("common_tokens, range_tokens", [(perplexity.COMMON_TOKENS, perplexity.RANGE_TOKENS), (20, 150)])
def test_scores_match_plain_kneser_ney(spark, monkeypatch, common_tokens, range_tokens):
    monkeypatch.setattr(perplexity, "COMMON_TOKENS", common_tokens)
    monkeypatch.setattr(perplexity, "RANGE_TOKENS", range_tokens)
    # Made-up texts of few words, so that runs repeat; one text stands alone.
    draw = np.random.default_rng(5)
    texts = [" ".join(f"w{k}" for k in draw.zipf(1.5, draw.integers(0, 25)) if k < 40) for _ in range(120)]
    texts += [None, "", "only here and only here", texts[3]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    tokens = [(t or "").split() + ["</s>"] for t in texts]
    score = kneser_ney(tokens)
    unseen = [(1000, "w1 w2 never w1 w1"), (1001, "never"), (1002, "here w1 only here")]
    both = docs.union(spark.createDataFrame(unseen, "doc_id long, text string"))
    expected = {i: score((t or "").split() + ["</s>"]) for i, t in rows + unseen}
    found = {r["doc_id"]: r["score"] for r in perplexity.score_texts(both, perplexity.train_trigrams(docs)).collect()}
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[i], expected[i], rel_tol=1e-9) for i in expected)


def test_small_counts_take_a_byte(tmp_path):
    counts = np.array([1, 255, 256, 3, 70_000] + [1] * 995, dtype="<u4")
    rows = np.zeros(len(counts), dtype=perplexity.TRIPLE)
    rows["triple"], rows["count"] = np.arange(len(counts), dtype="<u8") << np.uint64(50), counts
    name = perplexity._write(str(tmp_path), rows)
    assert (tmp_path / name).stat().st_size < 9.1 * len(rows)
    stored = perplexity.SortedRanges(str(tmp_path), {0: name}, [1], perplexity.TRIPLE)
    stored.open()
    assert (stored.find(rows["triple"][::-1])["count"] == counts[::-1]).all()
    assert (stored.find(rows["triple"] + np.uint64(1))["count"] == 0).all()


def test_a_model_of_one_text(spark):
    docs = spark.createDataFrame([(1, "a b a")], "doc_id long, text string")
    found = perplexity.score_texts(docs, perplexity.train_trigrams(docs)).first()["score"]
    assert math.isclose(found, kneser_ney([["a", "b", "a", "</s>"]])(["a", "b", "a", "</s>"]))


def test_perplexity_against_brute_force(spark):
    # Made-up sentences.
    texts = ["the cat sat on the mat", "The dog sat", "a cat ran on", "the mat ran", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = perplexity.train_trigrams(docs)
    words = Counter(w for t in texts for w in (t or "").lower().split() + ["</end>"])
    n, v = sum(words.values()), len(words)
    assert (model.tokens, model.vocabulary) == (n, v)
    for r in perplexity.score_texts(docs, model).collect():
        tokens = (texts[r["doc_id"]] or "").lower().split() + ["</end>"]
        assert r["n_tokens"] == r["n_known"] == len(tokens)
        assert math.isclose(r["base_score"], sum(math.log10((words[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens))
    likely, unlikely = (r["score"] for r in perplexity.score_texts(
        spark.createDataFrame([(1, "the cat sat"), (2, "sat the the")], "doc_id long, text string"), model
    ).orderBy("doc_id").collect())
    assert unlikely < likely < 0


def test_mix_meets_targets(spark, sf_small):
    docs = documents(spark, sf_small)
    plan = mixing.plan_mix(docs).toPandas()
    assert (plan.taken <= 2 * plan["size"]).all()
    by_source = plan.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (by_source.source_size == by_source["size"]).all()
    assert (abs(by_source.taken - by_source.target) <= 1).all()
    assert abs(by_source.taken.sum() / plan["size"].sum() - 1.5) < 0.01
    words = F.sum(F.regexp_count("text", F.lit(mixing.WORD)))
    assert mixing.mix_documents(docs).select(words).first()[0] == plan.taken.sum()


def test_targets_stop_at_the_cap():
    assert mixing.fill_targets([10, 100, 100], [3, 1, 2], 315, 2) == [20.0, 295 / 3, 590 / 3]
    assert mixing.fill_targets([], [], 0, 2) == []


def test_shards_are_even_and_gapless(spark, sf_small):
    placed = sharding.shard_documents(documents(spark, sf_small), shards=4).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert sizes.max() / sizes.mean() < 1.02 and len(sizes) == 4
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, quality int")
    model = perplexity.train_trigrams(docs)
    for found in (
        perplexity.score_texts(docs, model),
        quality.score_quality(docs, quality.fit_quality(docs)),
        language.identify_language(docs, language.fit_language(docs)),
        mixing.mix_documents(docs),
        sharding.shard_documents(docs),
    ):
        assert found.count() == 0
