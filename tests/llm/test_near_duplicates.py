"""Near duplicates against a brute-force comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from starforge.operators.components import connected_components
from starforge.llm.near_duplicates import fingerprint_links, fingerprints, keep_one_per_group, near_duplicates

SCHEMA = "doc_id long, text string, component string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_documents():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        text = rng.choices(words, k=300)
        rows.append((2 * i + 10, " ".join(text), "x"))
        text[rng.randrange(300)] = "changed"
        rows.append((2 * i + 11, " ".join(text), None))
    return rows + [(5, None, "x"), (6, "", "x"), (7, " \n", "x"), (8, "Ä one", "x"), (9, "ä one", "x"), (3, rows[0][1].upper(), "x"), (3, rows[0][1].upper(), "x"), (None, "alone", "x")]


def expected_components(rows):
    prints = [plain_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4 and group[i] > group[j]:
                    group[i], changed = group[j], True
    return prints, group


def test_components_equal_brute_force(spark):
    rows = made_up_documents()
    prints, group = expected_components(rows)
    ids = [min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "fingerprint", "component_id").collect()
    got = sorted(((r[0], r[1] % (1 << 64), r[2]) for r in found), key=str)
    assert got == sorted(zip((r[0] for r in rows), prints, ids), key=str)


def test_one_row_of_each_group_stays(spark):
    rows = made_up_documents()
    _, group = expected_components(rows)
    kept = keep_one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component"]
    want = [min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(want, key=str)


def test_links_are_found_at_every_bit_position(spark):
    base = 0x0123456789ABCDEF
    far = [base] + [base ^ sum(1 << b for b in bits) for bits in ([0, 21, 42, 63], [1, 2, 3, 4], [20, 21, 22, 43], [62, 63, 41, 0], [5, 6, 7, 8, 9])]
    signed = [x - (1 << 64) if x >> 63 else x for x in far]
    found = fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long")).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_long_chain_is_one_component(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(7, 7), (300, 301)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 300: 300, 301: 300}


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fingerprints(empty).count() == near_duplicates(empty).count() == keep_one_per_group(empty).count() == 0
    assert near_duplicates(empty.withColumn("digest", F.lit(1))).columns[0] == "doc_id"


def test_kept_documents_keep_all_their_columns(spark):
    rows = [(1, "one two three four five", 8, 9), (2, "one two three four five", 7, 6)]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, _digest int, id int"))
    assert kept.columns == ["doc_id", "text", "_digest", "id"] and [tuple(r) for r in kept.collect()] == rows[:1]
