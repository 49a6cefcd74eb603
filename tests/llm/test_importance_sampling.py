"""Importance resampling against a plain computation over small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from starforge.llm import importance_sampling
from starforge.llm.byte_hashes import crc32, xxh64
from starforge.llm.importance_sampling import intern, resample, resample_query

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [w.encode() for w in words] + [f"{a} {b}".encode() for a, b in zip(words, words[1:])]


def expected(documents, target, percent=25, min_words=20):
    buckets = lambda text: [zlib.crc32(f) % 10000 for f in features(text)[1]]
    corpus = Counter(b for _, text in documents for b in buckets(text))
    wanted = Counter(b for text in target for b in buckets(text))
    every, aimed = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    rows = []
    for doc_id, text in documents:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * every / ((corpus[b] + 1) * aimed))) for b in buckets(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((doc_id, len(features(text)[0]), len(gains), weight, score))
    eligible = sorted((-r[4], r[0]) for r in rows if r[1] >= min_words)
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(eligible[: len(eligible) * percent // 100])}
    return sorted(((*r, ranks.get(r[0])) for r in rows), key=str)


def made_up_documents():
    rng = random.Random(5)
    words = ["The", "öl", "ÖL", "a", "x1", "Straße", "supercalifragilisticexpialidocious" * 2, "no", "it's"] + [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(80)]
    texts += ["", None, "...", "\x00 \x7f", "one", "a,b;c\nd", texts[0], " ".join(rng.choices(words, k=5000))]
    return [(10 * i - 30, t) for i, t in enumerate(texts)] + [(None, "no number")]


def test_draw_equals_plain_computation(spark, monkeypatch):
    rows, target = made_up_documents(), ["the w1 w2 öl", None, "w1 w2 w3 the", ""]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, rank string").repartition(3)
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows, target)
    words = importance_sampling.Words(docs.select("text").toArrow()["text"].combine_chunks())
    whole = Counter((int(t), bytes(words.data[a:b])) for f in words.features() for t, a, b in zip(*f))
    monkeypatch.setattr(importance_sampling, "BLOCK_WORDS", 7)
    assert Counter((int(t), bytes(words.data[a:b])) for f in words.features() for t, a, b in zip(*f)) == whole


def test_equal_keys_of_different_bytes_get_slots_of_their_own(monkeypatch):
    """All keys are made to collide, so only the bytes tell the features apart."""
    monkeypatch.setattr(importance_sampling, "xxh64", lambda data, starts, sizes: np.full(len(starts), 3, dtype=np.uint64))
    words = [b"alpha", b"alphb", b"alpha", b"a longer run of bytes 1", b"a longer run of bytes 2", b"a longer run of bytes 1", b"alph"]
    data = np.frombuffer(b" ".join(words) + b" " * 8, dtype=np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    slots, owner = intern(data, ends - [len(w) for w in words], ends)
    assert [words.index(w) for w in words] == [slots.tolist().index(s) for s in slots]
    assert (owner >= 0).sum() == 5


def test_hashes_equal_those_of_the_libraries():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 5000, dtype=np.uint8)
    starts, sizes = rng.integers(0, 4900, 3000), rng.integers(0, 70, 3000)
    runs = [data[a : a + n].tobytes() for a, n in zip(starts, sizes)]
    assert xxh64(data, starts, sizes).tolist() == [xxhash.xxh64_intdigest(r) for r in runs]
    assert crc32(data, starts, sizes).tolist() == [zlib.crc32(r) for r in runs]


def test_no_documents_and_no_target(spark, data_root):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).collect() == []
    rows = [(1, "word " * 40), (2, "other " * 40)]
    assert resample(spark.createDataFrame(rows, "doc_id long, text string"), empty, percent=50).where("rank = 1").count() == 1


def test_query_draws_a_quarter(spark, data_root):
    rows = resample_query(spark, f"{data_root}/sf0.001").collect()
    ranks = sorted(r["rank"] for r in rows if r["rank"])
    assert ranks == list(range(1, sum(r.n_features >= 39 for r in rows) // 4 + 1))
