"""Token counts and the codec against the tokenizers library; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rfmlens.llm import bpe, bpe_codec, tables, token_counts

ODD = [
    None, "", " ", "\n\n  \t", "It's we'RE they'll 'tis x'r", "a  b   c   d\x85e\x1cf", "ÉÈ ß İ ſ ª º ² ½ 1234", "x" * 5000,
    "end<|endoftext|>start <|startoftext|> <|ENDOFTEXT|>", "中文 текст Ελλάς ΣΑΣ 😀👍🏽 é Å ١٢٣  x", " 'd" * 900, "=-" * 3000 + "\0",
]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def mixed_texts(n=60):
    """Texts that share long passages at shifting places, with odd joins between them."""
    pick = random.Random(5)
    words = ["the", "Straße", "re'", "'ll", " ", "\n", "l'été", "x2", "--", "don't", "99", "\t ", "naïve", "word" * 3]
    shared = [" ".join(pick.choices(words, k=600)) for _ in range(5)]
    return ["".join(pick.choices(words, k=pick.randint(1, 300))) + pick.choice(shared)[pick.randint(0, 9):] for _ in range(n)]


def test_counts_equal_the_library(spark):
    texts = ODD + mixed_texts()
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = token_counts.count_tokens(docs, bpe.read_vocabulary("word_bpe_49k.json"), limit=100).orderBy("doc_id").collect()
    want = [len(library("word_bpe_49k.json").encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r.n_tokens for r in got] == want
    assert [(r.n_bytes, r.over_limit) for r in got] == [(len((t or "").encode()), n > 100) for t, n in zip(texts, want)]


def test_ids_and_decoded_text_equal_the_library(spark):
    texts = ODD + mixed_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary, tok = bpe.read_vocabulary("byte_bpe_50k.json"), library("byte_bpe_50k.json")
    got = bpe_codec.decode(bpe_codec.encode(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        ids = tok.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, np.uint32).tolist() == ids
        assert row.decoded == tok.decode(ids, skip_special_tokens=False)


@pytest.fixture(scope="module")
def short_chunks():
    """A codec, used with chunks of a few characters so that almost every word meets a join."""
    return bpe_codec.Codec(bpe.read_vocabulary("byte_bpe_50k.json")), library("byte_bpe_50k.json")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["'", "r", "e", "l", "é", " ", "  ", "\n", "1", "-", "the ", "'ve", "中", "ab"]), max_size=80).map("".join))
def test_joins_are_repaired_at_any_cut(short_chunks, text):
    codec, tok = short_chunks
    out, tail = [], ""
    for a in range(0, len(text), 3):
        ids, tail = codec._join(tail, text[a:a + 3])
        out += ids
    out += map(codec.ids.__getitem__, codec.merges.words(tail))
    assert np.frombuffer(b"".join(out), np.uint32).tolist() == tok.encode(text, add_special_tokens=False).ids


def test_shared_passages_become_shared_chunks():
    texts = mixed_texts(2)
    passage = "".join(random.Random(1).choices("abcdefgh ", k=20_000))
    chunks = [{t[a:b] for a, b in zip(c, c[1:])} for t in (texts[0] + passage, texts[1] + passage) for c in [bpe_codec.cuts(t)]]
    assert len(chunks[0] & chunks[1]) >= 10


def test_only_chunks_that_come_again_are_remembered():
    codec = bpe_codec.Codec(bpe.read_vocabulary("byte_bpe_50k.json"))
    passage = "".join(random.Random(2).choices("abcdefgh ", k=20_000))
    first = codec.encode(passage)
    assert not codec._chunks
    assert codec.encode(passage) == first and len(codec._chunks) >= 10
    assert codec.encode(passage) == first


def test_only_words_that_come_again_are_remembered():
    memo = bpe.WordMemo(len)
    assert [memo[w] for w in ("once", "again", "again", "again")] == [4, 5, 5, 5]
    assert dict(memo) == {"again": 5}


def test_python_workers_get_few_rows_at_once(spark):
    size = F.arrow_udf(lambda rows: pa.array([len(rows)] * len(rows), pa.int64()), "long")
    got = tables.stored_in_small_batches(spark.range(0, 2500, 1, 1).select("id", size("id").alias("n"))).collect()
    assert len(got) == 2500 and max(r.n for r in got) <= 1000


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs, bpe.read_vocabulary("word_bpe_49k.json")).count() == 0
    assert bpe_codec.encoding_report(docs, bpe.read_vocabulary("byte_bpe_50k.json")).count() == 0
