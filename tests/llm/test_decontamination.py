"""Benchmark passages are found with edits, and nothing else is."""

import random

from starforge.llm.decontamination import drop_leaks, find_leaks

DOCS = "doc_id long, text string, item_id string"


def test_finds_exact_and_edited_passages(spark):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n))
    items = [(i, text(40)) for i in range(5)] + [(90, None), (91, ""), (92, "short")]
    edited = list(items[1][1])
    for at in (20, 70, 110, 160):
        edited[at] = "#"
    del edited[90]
    rows = [
        (1, text(200), "a"),
        (2, text(50) + " " + items[0][1].upper().replace(" ", "\n ") + " " + text(50), "a"),
        (3, "".join(edited), None),
        (4, items[2][1][: len(items[2][1]) // 2], "a"),
        (5, None, "a"),
        (6, "", "a"),
        (7, text(30000) + items[3][1], "a"),
        (7, text(30000) + items[3][1], "a"),
    ]
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.edits) for r in find_leaks(docs, benchmark).collect())
    assert found == [(2, 0, 0), (3, 1, 5), (7, 3, 0), (7, 3, 0)]
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark).collect()) == [1, 4, 5, 6]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 == find_leaks(docs.limit(0), benchmark).count()
    assert drop_leaks(docs, benchmark.limit(0)).count() == len(rows)


def test_letter_case_costs_no_edits_in_any_script(spark):
    # Made-up passages, most of whose letters are not ASCII.
    items = [
        (1, "Schöne Füße hören über äußerst süße Größen, während müde Bären gähnen"),
        (2, "ο σοφός γέρος είδε τους μικρούς δρόμους της παλιάς πόλης"),
        (3, "быстрая лиса прыгает через ленивую собаку у старого дома"),
    ]
    docs = spark.createDataFrame([(i, f"«Ñ» {text.upper()} é", None) for i, text in items], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.edits) for r in find_leaks(docs, benchmark).collect()) == [(i, i, 0) for i, _ in items]
    assert drop_leaks(docs, benchmark).count() == 0


def test_an_edit_is_a_character_whatever_its_bytes(spark):
    # Made up for the test: 4 of 56 letters are replaced by letters of two and three bytes.
    passage = "the quick brown fox jumps over the lazy dog near old mill"
    edited = passage.replace("q", "é").replace("j", "ж").replace("z", "€").replace("mill", "mi€l")
    docs, benchmark = spark.createDataFrame([(1, edited, None)], DOCS), spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert [r.edits for r in find_leaks(docs, benchmark).collect()] == [4]


def test_passages_without_an_id_are_found(spark):
    passage = "a passage of the benchmark that has no number"
    docs = spark.createDataFrame([(1, f"before {passage} after", None), (2, "nothing of it", None)], DOCS)
    benchmark = spark.createDataFrame([(None, passage)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.edits) for r in find_leaks(docs, benchmark).collect()] == [(1, None, 0)]
    assert [r.doc_id for r in drop_leaks(docs, benchmark).collect()] == [2]


def test_long_runs_of_one_character(spark):
    """A passage with a row of underscores and a text that is nothing else match everywhere, in bounded memory."""
    passage = "fill in: " + "_" * 40 + " and then sign here"
    docs = spark.createDataFrame([(1, "_" * 100_000), (2, "x " + passage.upper())], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, passage)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()] == [(2, 5)]
    assert [r.doc_id for r in drop_leaks(docs, benchmark).collect()] == [1]
