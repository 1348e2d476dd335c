import hashlib
import os
import random
import sys
import time

import pytest
import tiktoken

from sheetforge.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.BytePairs(ranks).ids, special_tokens={})


def made_up_texts():
    r = random.Random(1)
    signs = "aaabcdeé ü  \t\n\r\x0b\x1c\x1f\x85\xa0 ​　ß1٣Ⅷ²'’.,;🙂漢字한ि́\x00" + "'s've'll"
    texts = ["", " ", "\n", "it's we'll I'D", "<|endoftext|> [INST]", "a" * 5000, " " * 3000 + "x", "ab" * 700 + "\n\n\n" + "é" * 301]
    return texts + ["".join(r.choice(signs) for _ in range(r.randint(1, 80))) for _ in range(3000)]


def test_equals_the_plain_encoder(ranks, plain):
    own = byte_pairs.BytePairs(ranks)
    for text in made_up_texts():
        ids = own.encode(text)
        assert ids == plain.encode_ordinary(text), text
        assert own.decode(ids) == text.encode()


def test_every_character_splits_alike(ranks, plain):
    own = byte_pairs.BytePairs(ranks)
    signs = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    other = [c for c in signs if own.encode(f"a{c}1 {c}.") != plain.encode_ordinary(f"a{c}1 {c}.")]
    assert other == []


def test_slices_do_not_change_matches(ranks, monkeypatch):
    own = byte_pairs.BytePairs(ranks)
    texts = [t for t in made_up_texts() if t]
    whole = [own.split.findall(t) for t in texts]
    monkeypatch.setattr(byte_pairs, "SLICE", 7)
    assert [[m for part in own.matches(t) for m in part] for t in texts] == whole


def test_long_match_takes_little_time(ranks, plain):
    r = random.Random(4)
    text = "".join(r.choice("abcdefghij") for _ in range(200_000))
    began = time.monotonic()
    ids = byte_pairs.BytePairs(ranks).encode(text)
    assert time.monotonic() - began < 30
    assert ids == plain.encode_ordinary(text)


def test_documents(spark, ranks, plain):
    texts = [None, "", "Hello  world\n", "Hello  world\n", "long " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id long, text string, ids string")
    out = {r.doc_id: tuple(r)[1:] for r in byte_pairs.encoding_digests(docs, ranks).collect()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for i, t in [*enumerate(texts), (None, "no id")]:
        ids = plain.encode_ordinary(t or "")
        assert out[i] == (len(ids), digest(",".join(map(str, ids)).encode()), digest((t or "").encode()))
    assert byte_pairs.encoding_digests(docs.limit(0), ranks).collect() == []
