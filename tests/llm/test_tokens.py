"""Encoding and packing against the tokenizers library and the limits of a sequence."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from scanlens.llm.bpe import decode_ids, encode_texts, vocabulary
from scanlens.llm.packing import pack_documents, vector_best_fit
from tests.llm.conftest import prose, table


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def library_ids(path, texts):
    from tokenizers import Tokenizer
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoding_equals_the_library_and_decodes(spark, odd_texts, tokenizer_path):
    pick = random.Random(5)
    mixed = ["".join(chr(pick.choice((pick.randrange(32, 600), pick.randrange(0x900, 0x3100), 0x1F600 + pick.randrange(50))))
                     for _ in range(60)) for _ in range(40)]
    texts = odd_texts + mixed + ["<|endoftext|>", "end<|endoftext|> of", "a" * 3000, " " * 300, "don't 1½ ²"]
    rows = decode_ids(encode_texts(table(spark, texts), tokenizer_path), tokenizer_path).orderBy("doc_id").collect()
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == library_ids(tokenizer_path, texts)
    assert [r["decoded"] for r in rows] == [t or "" for t in texts]


def test_long_and_short_words_merge_alike(tokenizer_path):
    with open(tokenizer_path, "rb") as f:
        known = vocabulary(f.read())
    for word in ("tokenization", "aaaaaaaaaaaa", "xyzzy" * 9, "ab"):
        raw = np.frombuffer(word.encode(), np.uint8)
        assert known._merge_short(raw[None, :]) == [known._merge_long(raw)]


@pytest.mark.parametrize("limits", [{}, {"max_documents": 3}, {"rule": "dot", "max_documents": 4}])
def test_packing_covers_every_token_within_limits(spark, odd_texts, tokenizer_path, limits):
    texts = odd_texts + [prose(i, 5 + i) for i in range(60)]
    ids = [e + [0] for e in library_ids(tokenizer_path, texts)]
    rows = pack_documents(table(spark, texts), tokenizer_path, tokens=256, **limits).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, own in pieces.items():
        own.sort()
        assert [p[0] for p in own] == list(range(len(own)))
        assert [p[1] for p in own] == [sum(p[2] for p in own[:i]) for i in range(len(own))]
        assert sum(p[2] for p in own) == len(ids[doc]) and all(p[2] == 256 for p in own[1:])
    assert len(pieces) == len(texts)
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 256 and len(own) <= limits.get("max_documents", 256)
    if not limits:
        assert len(sequences) <= sum(map(len, ids)) / 256 * 1.02 + 1


@pytest.mark.parametrize("limit", [100**2, 300**2])
def test_packing_keeps_the_attention_limit(spark, tokenizer_path, limit):
    texts = [prose(i, 5 + 3 * i) for i in range(60)]
    rows = pack_documents(table(spark, texts), tokenizer_path, tokens=256, max_attention=limit).collect()
    squares, lengths = defaultdict(int), defaultdict(int)
    for r in rows:
        squares[r["sequence_id"]] += r["length"] ** 2
        lengths[r["sequence_id"]] += r["length"]
    assert max(squares.values()) <= limit and max(lengths.values()) <= 256
    assert sum(lengths.values()) == sum(len(ids) + 1 for ids in library_ids(tokenizer_path, texts))


def test_packing_takes_very_long_white_space(spark, tokenizer_path):
    texts = ["a word" + " " * 1_200_000 + "and<|endoftext|>", "short"]
    rows = pack_documents(table(spark, texts), tokenizer_path).collect()
    lengths = [sum(r["length"] for r in rows if r["doc_id"] == i) for i in range(2)]
    assert lengths == [len(ids) + 1 for ids in library_ids(tokenizer_path, texts)]


def test_packing_an_empty_table(spark, tokenizer_path):
    assert pack_documents(table(spark, []), tokenizer_path).count() == 0


def test_best_fit_respects_every_dimension():
    demands = np.random.default_rng(1).integers(1, 60, (300, 3)).astype(float)
    capacity = np.array([100.0, 90.0, 120.0])
    for rule in ("norm", "dot"):
        bins = vector_best_fit(demands, capacity, rule)
        used = np.array([demands[bins == b].sum(axis=0) for b in range(bins.max() + 1)])
        assert (used <= capacity + 1e-6).all() and len(used) < 170
