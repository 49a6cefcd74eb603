"""Repeated passages against a word-by-word search of all windows."""

import random

from starforge.llm.repeated_passages import remove_repeated_passages, without_repeats

SCHEMA = "doc_id long, text string, n_chars long, spans string, rest string"


def made_up_documents():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)] + ["é", "日本"]
    shared = [rng.choices(words, k=n) for n in (13, 14, 60, 12, 200)]
    rows = []
    for i in range(80):
        text = rng.choices(words, k=rng.randrange(60))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            begin = rng.randrange(len(passage) // 3 + 1)
            text += passage[begin : begin + rng.randrange(10, 220)] + rng.choices(words, k=rng.randrange(4))
        rows.append((i, rng.choice((" ", "\n", "  ")).join(text), 1, "a", "b"))
    loop = " ".join(["again"] * 50)
    return rows + [(100, None, 1, None, "b"), (101, "", 1, "a", None), (102, loop, 1, "a", "b"), (103, loop, 1, "a", "b"), (103, loop, 1, "a", "b"), (None, loop, 1, "a", "b")]


def plain_removal(rows, window=13):
    texts = [(i, (t or "").split()) for i, t, *_ in rows]
    first = {}
    for i, words in texts:
        for at in range(len(words) - window + 1):
            if i is not None:
                key = tuple(words[at : at + window])
                first[key] = min(first.get(key, i), i)
    for i, words in texts:
        gone = set()
        for at in range(len(words) - window + 1):
            if i is not None and first[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        yield i, len(words), len(gone), [w for at, w in enumerate(words) if at not in gone]


def test_removal_equals_brute_force(spark):
    rows = made_up_documents()
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_removed, (r.text or "").split()) for r in found), key=str)
    want = sorted(plain_removal(rows), key=str)
    assert got == want
    assert sum(r[2] for r in want) > 500


def test_columns_stay(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    left = without_repeats(docs)
    assert left.dtypes == docs.dtypes and left.count() == docs.count()
    assert all(r.n_chars == len(r.text) for r in left.collect() if r.text is not None)
    assert without_repeats(docs.limit(0)).count() == 0
