"""Shards are equal in rows and in their mixture of sources."""

import zlib
from collections import Counter

from starforge.llm.sharding import _FIRST_SLOT, interleave


def test_every_shard_has_the_mixture(spark):
    rows = [(i, "é" * (i % 5), "web" if i % 3 else "books", 0) for i in range(1203)] + [(5, None, None, 0), (5, None, None, 0), (None, "", "web", 0)]
    found = interleave(spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _, _ in rows)
    sizes = Counter(r.shard for r in found)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    books = {i for i, _, source, _ in rows if source == "books"}
    shares = Counter(r.shard for r in found if r.doc_id in books)
    assert max(shares.values()) - min(shares.values()) <= 2


def test_few_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, "b", "s")], "doc_id long, text string, source string")
    assert interleave(docs).count() == 2
    assert interleave(docs.limit(0)).count() == 0


def test_positions_beyond_32_bits(spark):
    first = _FIRST_SLOT.format(total=400_000_000, shards=8, more=7)
    assert spark.sql(f"SELECT {first} AS slot FROM VALUES 7 AS t(shard)").first().slot == 350_000_000
