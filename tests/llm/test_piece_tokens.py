"""SentencePiece tokens against the public library: ids, spans and decoded texts."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from eventlab.llm import piece_tokens

# Made-up texts with odd characters for every branch of the encoder.
ODD = ["", " ", "  ", "a", " a  b ", "▁", "a▁b ▁▁c", "\n\t x\r\n", "ﬁne ｆｕｌｌ　width ①②", "été Ångström ½", "日本語 ไทย 👩‍🚀", "\x00 nul", "aaaa" * 2000, " ​﻿ "]


def model_bytes():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL_FILE), "rb") as file:
        return file.read()


def with_character_map(trim=False):
    """The public model with a compiled character map and, if asked for, trimmed
    spaces.  A second specification adds to the first, as protocol buffers do."""
    own = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    spec = next(value for number, value in piece_tokens._fields(own) if number == 3)
    spec += b"\x20" + bytes([trim])
    size, prefix = len(spec), b"\x1a"
    while size > 127:
        prefix, size = prefix + bytes([size & 127 | 128]), size >> 7
    return model_bytes() + prefix + bytes([size]) + spec


def invented(n=400):
    rng = random.Random(2)
    letters = "aeinorst  ▁.,12éñßﬁ①ｶﾞ한é́日👍\n　"
    return ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("data", [model_bytes, with_character_map, lambda: with_character_map(trim=True)])
def test_ids_spans_and_texts(data):
    data, texts = data(), ODD + invented()
    known = sentencepiece.SentencePieceProcessor(model_proto=data)
    encoder = piece_tokens.PieceEncoder(piece_tokens.PieceModel.parse(data))
    ids, starts, ends, bounds = encoder.encode(texts)
    decoded = encoder.decode(ids, bounds).to_pylist()
    for k, text in enumerate(texts):
        at = slice(bounds[k], bounds[k + 1])
        expected = known.encode(text, add_bos=True, add_eos=True)
        assert ids[at].tolist() == expected, text
        assert decoded[k] == known.decode(expected)
        assert starts[at][0] == ends[at][0] == 0 and ends[at].max() <= len(text.encode())
        assert (starts[at][1:-1] <= ends[at][1:-1]).all() and (starts[at][2:-1] == ends[at][1:-2]).all()


def test_spans_hold_the_text_of_their_pieces():
    encoder = piece_tokens.PieceEncoder(piece_tokens.PieceModel.parse(model_bytes()))
    text = "Two words, één ▁ 日本 end"
    ids, starts, ends, _ = encoder.encode([text])
    for i, a, b in zip(ids[1:-1], starts[1:-1], ends[1:-1]):
        piece, kind = encoder.model.pieces[i], encoder.model.kinds[i]
        covered = text.encode()[a:b]
        expected = bytes([int(piece[3:5], 16)]) if kind == piece_tokens.BYTE else piece.replace("▁", " ").encode()
        assert covered.replace("▁".encode(), b" ") == (expected if a else expected[1:])


def test_broken_byte_pieces_are_marked():
    encoder = piece_tokens.PieceEncoder(piece_tokens.PieceModel.parse(model_bytes()))
    known = sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    ids = [encoder.of_byte[b] for b in b"\xe6\x97\xff\xf0\x9f\x91a"] + [29874, 0, 1, 29874]
    assert encoder.decode(np.array(ids), np.array([0, len(ids)])).to_pylist() == [known.decode(ids)]


def test_documents(spark, sf_tiny):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL_FILE)
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text", F.lit(1).alias("ids"))
    odd = spark.createDataFrame([(-i, t, 1) for i, t in enumerate([*ODD, None, "x" * 50_000], 1)], "doc_id long, text string, ids int")
    docs = docs.union(odd).unionAll(odd.limit(1))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = piece_tokens.decode_pieces(piece_tokens.encode_pieces(docs, path), path).collect()
    assert len(rows) == docs.count()
    for r in rows:
        expected = known.encode(texts[r["doc_id"]], add_bos=True, add_eos=True)
        assert r["ids"] == expected and r["decoded"] == known.decode(expected)
        assert bytes(r["packed"]) == np.array(expected, dtype="<u4").tobytes()
    assert piece_tokens.encode_pieces(docs.limit(0), path).count() == 0


def test_report(spark, sf_tiny):
    rows = piece_tokens.piece_report(spark, sf_tiny).join(spark.read.parquet(f"{sf_tiny}/documents.parquet"), "doc_id")
    sizes = F.octet_length(F.coalesce("text", F.lit("")))
    whole = rows.filter((F.col("covered_bytes") == sizes) & (F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256) == F.col("decoded_sha256")))
    assert whole.count() == rows.count() > 0


def test_words_merged_side_by_side_or_alone_get_the_same_ids():
    encoder = piece_tokens.PieceEncoder(piece_tokens.PieceModel.parse(model_bytes()))
    rng = random.Random(3)
    pieces = list(encoder.known)
    words = {"".join(rng.choices(pieces, k=rng.randint(1, 6))) for _ in range(20000)} | {"", "a", "👩‍🚀x", "a" * 64, "a" * 65}
    done, ids, counts = encoder.met.encode_many(list(words))
    assert len(done) > 15000 and {"a", "a" * 64} <= set(done) <= words
    ends = np.cumsum(counts)
    for word, end, count in zip(done, ends, counts):
        assert ids[end - count : end].tolist() == encoder.merge(word)
