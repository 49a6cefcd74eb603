"""Winnowed fingerprints against a plain computation, and their match guarantee."""

import random
import re

from pyspark.sql import functions as F

from starforge.llm.winnowing import compare_texts, hashes, likeness, positions, winnow


def made_up_texts():
    rng = random.Random(2)
    words = [f"word{i}" for i in range(50)] + ["ü", "a,", "x" * 70]
    texts = [" ".join(rng.choices(words, k=k)) for k in (1, 2, 3, 4, 5, 10, 11, 12, 60, 400)]
    return texts + ["same " * 100, "", None, " \n\t ", "a b", "日本語" * 200]


def gram_hashes(spark, texts):
    """The 32-bit hashes of every text's grams, each text's words given one row."""
    words = [re.findall(r"[^ \t-\r]{1,32}", t or "") for t in texts]
    rows = spark.createDataFrame([(i, j, w) for i, ws in enumerate(words) for j, w in enumerate(ws)], "i int, j int, w string")
    known = {(r.i, r.j): r.h for r in rows.select("i", "j", F.xxhash64("w").alias("h")).collect()}
    grams = [(i, j, [known[i, x] for x in range(j, min(j + 4, len(ws)))]) for i, ws in enumerate(words) for j in range(max(len(ws) - 3, min(len(ws), 1)))]
    columns = [F.when(F.size("g") > k, F.get("g", F.lit(k))) for k in range(4)]
    found = spark.createDataFrame(grams, "i int, j int, g array<long>").select("i", "j", F.xxhash64(*columns).alias("h")).collect()
    out = [[] for _ in texts]
    for r in sorted(found, key=lambda r: (r.i, r.j)):
        out[r.i].append(r.h & 0xFFFFFFFF)
    return out


def test_each_window_keeps_its_rightmost_least_hash(spark):
    texts = made_up_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    chosen = winnow(F.col("text"))
    found = {r.i: (r.h, r.p) for r in frame.select("i", hashes(chosen).alias("h"), positions(chosen).alias("p")).collect()}
    for i, grams in enumerate(gram_hashes(spark, texts)):
        kept = {}
        for begin in range(max(len(grams) - 7, min(len(grams), 1))):
            place = min(range(begin, min(begin + 8, len(grams))), key=lambda j: (grams[j], -j))
            kept[place + 1] = grams[place]
        assert (found[i][1], found[i][0]) == (list(kept), list(kept.values())), texts[i]


def test_a_shared_passage_of_eleven_words_is_found_and_one_of_three_is_not(spark):
    rng = random.Random(4)
    rows = []
    for i in range(40):
        mine, theirs = ([f"{who}{rng.random()}" for _ in range(60)] for who in "ab")
        size = 11 if i % 2 else 3
        at, to = rng.randrange(49), rng.randrange(49)
        theirs[to : to + size] = mine[at : at + size]
        rows.append((i, " ".join(mine), " ".join(theirs)))
    frame = spark.createDataFrame(rows, "i int, a string, b string").select("i", likeness(winnow(F.col("a")), winnow(F.col("b"))).alias("near"))
    assert all((r.near > 0) == (r.i % 2 == 1) for r in frame.collect())


def test_comparison_of_columns(spark):
    rows = [(1, "one two three four five", "one two three four five", None, "x"), (2, None, " ", "a b", "x"), (3, "日本語" * 900, "日本語" * 900, "日本語" * 450, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, copy string, part string, copy_likeness string")
    found = {r.doc_id: r for r in compare_texts(frame, "text", ["copy", "part"]).collect()}
    assert [(found[i].copy_likeness, found[i].text_fingerprint == found[i].copy_fingerprint) for i in (1, 2, 3)] == [(1.0, True)] * 3
    assert (found[1].part_likeness, found[2].part_likeness, found[2].text_fingerprint) == (0.0, 0.0, "")
    assert re.fullmatch(r"([0-9a-f]+@\d+ ?)+", found[1].text_fingerprint) and found[3].part_likeness > 0.5
    assert compare_texts(frame.limit(0), "text", ["part"]).collect() == []
