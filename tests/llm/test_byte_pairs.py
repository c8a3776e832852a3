"""Byte-pair encoding against the tokenizers library, and decoding as its exact reverse."""

from __future__ import annotations

import json
import os
import random

import pytest

from cargoledger.llm import byte_pairs

# Made-up texts with odd blanks, signs, scripts, special tokens and very long units.
TEXTS = [
    None, "", " ", "  ", "a", " a  b ", "It's John's,  they'LL\n\n go\t now", "x <|endoftext|> y<|endoftext|><|endoftext|>", "<|endoftext|>",
    "naïve Ærøskøbing 東京タワー 123４５ 🙂🙂", "aaaa" * 5000, "ab" * 999 + " " * 500 + "c", "   \u0085x\x1c y\x00", "é ‍", "don't" * 40,
]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_texts_match_the_library(spark, tokenizer):
    r = random.Random(1)
    mixed = ["".join(r.choices("ab eE's1\n\t-é中", k=300)) for _ in range(30)]
    texts = [*TEXTS, *mixed, mixed[0]]
    docs = spark.createDataFrame([(i, t, "old", i) for i, t in enumerate(texts)], "doc_id bigint, text string, ids string, `a b` int").repartition(3)
    description = byte_pairs.read_description()
    encoded = byte_pairs.encode(docs, description)
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r.doc_id: r.ids for r in encoded.collect()} == expected
    back = byte_pairs.decode(encoded, description)
    assert {(r.doc_id, r["a b"]): r.text for r in back.collect()} == {(i, i): t or "" for i, t in enumerate(texts)}


def test_ids_that_form_no_character(spark, tokenizer):
    broken = [[160], [160, 50256, 64], None, []]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(broken)], "doc_id bigint, ids array<int>")
    got = {r.doc_id: r.text for r in byte_pairs.decode(rows, byte_pairs.read_description()).collect()}
    assert got == {i: tokenizer.decode(b or [], skip_special_tokens=False) for i, b in enumerate(broken)}


def test_words_forgotten_and_learned_again(tokenizer):
    encoder = byte_pairs.WordEncoder(byte_pairs.BytePairs(byte_pairs.read_description()), max_words=5)
    for text in ["one two three four five six", "seven one", "two eight nine ten eleven twelve", "one two three"] * 3:
        assert b"".join(encoder.encode([text])) == b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(text).ids)


def test_merges_must_come_in_order():
    signs = {c: i for i, c in enumerate(byte_pairs.printable_bytes())}
    vocabulary = signs | {"ab": 256, "abc": 257}
    model = {"vocab": vocabulary, "merges": ["ab c", "a b"]}
    with pytest.raises(ValueError):
        byte_pairs.BytePairs(json.dumps({"model": model, "added_tokens": []}))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    description = byte_pairs.read_description()
    assert byte_pairs.decode(byte_pairs.encode(none, description), description).columns == ["doc_id", "text"]
    assert byte_pairs.encode(none, description).count() == 0
