"""Stages of the corpus pipeline on small invented texts."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], SCHEMA)


def test_rows_with_shared_or_missing_ids_are_told_apart(spark):
    # Made-up texts.
    long = " ".join(f"word{k}" for k in range(100))
    texts = [(None, "one text"), (None, "another text"), (None, "12 !?"), (None, "one  text"), (None, None)]
    texts += [(7, "first of two"), (7, "second of two"), (7, "34"), (8, long), (None, long + " end"), (7, long + " stop")]
    docs = documents(spark, [(i, t, "en") for i, t in texts])
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    expected = [(None, "another text"), (None, "one  text"), (7, "first of two"), (7, "second of two"), (8, long)]
    assert sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str) == sorted(expected, key=str)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert {(r["doc_id"], r["text"]) for r in mixed.collect()} >= set(expected)


def test_texts_without_any_label_stay(spark):
    # Made-up texts.
    docs = documents(spark, [(1, "a text", None), (2, "12 !?", None), (3, None, None), (4, "another", None)])
    assert sorted(r["doc_id"] for r in corpus_pipeline.readable_language(spark, docs, "").collect()) == [1, 4]


def test_missing_languages_are_filled_in(spark):
    # Made-up texts.
    texts = {"en": "the house and the garden with the dog", "de": "der Hund und die Katze sind nicht im Haus"}
    rows = [(i, f"{texts[lang]} {i}", lang if i % 5 else None) for i, lang in enumerate(["en", "de"] * 150)]
    found = corpus_pipeline.readable_language(spark, documents(spark, rows + rows[:1] + [(900, "12", None)]), "").collect()
    assert len(found) == len(rows) + 1
    right = [r["lang"] == ("de" if r["doc_id"] % 2 else "en") for r in found]
    assert sum(right) > 0.95 * len(right)
