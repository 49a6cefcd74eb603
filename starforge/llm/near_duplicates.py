"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of the hashes of a
document's word shingles. Two documents are linked when their fingerprints
differ in at most ``distance`` bits, and linked documents form components.

Finding the links: cut into ``distance // 2 + 1`` segments, two linked
fingerprints have a segment that differs in at most one bit. Every distinct
fingerprint is therefore stored once per bit, under the segment with that bit
removed; an equality join on these 64 keys meets every link, and the join
condition verifies the distance and accepts each pair under its first common
key only. Copies share one fingerprint, so they meet the join as one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.components import connected_components
from starforge.session import materialize

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: A-Z lower-cased, words joined by single spaces, XXH64 with seed 42 per shingle.

    A text with fewer words than a shingle is one shingle; without words the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    span = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[i:j], 42) for i, j in zip(starts[: len(words) - span + 1].tolist(), (ends[span - 1 :] - 1).tolist())],
        dtype="<u8",
    )
    votes = np.zeros(BITS, dtype=np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        block = hashes[begin : begin + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, digest, fingerprint) of every document; ``digest`` is a 64-bit hash of the text as given.

    The fingerprint's 64 bits are held in a signed long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint((t.as_buffer().to_pybytes() if t.is_valid else b""), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))],
                names=["doc_id", "digest", "fingerprint"],
            )

    text = F.col("text").cast("string")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, digest long, fingerprint long")


def _segments(distance: int) -> list[range]:
    """Bit positions of the segments, of nearly equal width."""
    count = max(2, distance // 2 + 1)
    cuts = [round(i * BITS / count) for i in range(count + 1)]
    return [range(a, b) for a, b in zip(cuts, cuts[1:])]


def _mask(bits: range) -> Column:
    value = sum(1 << b for b in bits)
    return F.lit(value - (1 << BITS) if value >= 1 << (BITS - 1) else value).cast("long")


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b), a < b, of the given distinct fingerprints that differ in at most ``distance`` bits."""
    variants = []
    for bits in _segments(distance):
        segment = F.shiftrightunsigned(F.col("fingerprint").bitwiseAND(_mask(bits)), bits.start)
        for bit in bits:
            rest = segment.bitwiseAND(F.lit(~(1 << (bit - bits.start))).cast("long"))
            variants.append(F.shiftleft(rest, 6).bitwiseOR(F.lit(bit).cast("long")))
    index = prints.select(F.explode(F.array(*variants)).alias("variant"), "fingerprint")
    left, right = index.alias("l"), index.alias("r")
    differ = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    removed = F.col("l.variant").bitwiseAND(F.lit(63).cast("long"))
    first_common = F.lit(False)
    earlier = F.lit(True)
    for bits in _segments(distance):
        inside = differ.bitwiseAND(_mask(bits))
        here = F.when(inside == 0, removed == bits.start).otherwise((F.bit_count(inside) == 1) & removed.between(bits.start, bits.stop - 1))
        first_common = first_common | (earlier & here)
        earlier = earlier & (F.bit_count(inside) > 1)
    return left.join(
        right,
        (F.col("l.variant") == F.col("r.variant"))
        & (F.col("l.fingerprint") < F.col("r.fingerprint"))
        & (F.bit_count(differ) <= distance)
        & first_common,
    ).select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, digest, fingerprint, component, component_id) of every document.

    ``component_id`` is the smallest doc_id that can be reached over links and
    ``component`` the smallest fingerprint, which rows without a doc_id have too.
    NULL and wordless texts have fingerprint 0 and are linked like any other;
    rows that repeat a doc_id each give a row; no rows give no rows; columns
    other than doc_id and text are ignored.
    """
    prints = materialize(fingerprints(documents, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    grouped = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    roots = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(roots, "component").select("fingerprint", "component", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "digest", "fingerprint", "component", "component_id")


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """One document, with all its columns, of each near-duplicate component.

    It is the one with the smallest doc_id; of rows that repeat a doc_id and
    its text, one stays. Rows without a doc_id stay only where no row of their
    component has one.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first")
    chosen = near_duplicates(documents).groupBy("component").agg(first).select("first.doc_id", "first.digest")
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64(F.col("text").cast("string")).alias("text_digest"))
    same = F.col("id").eqNullSafe(chosen["doc_id"]) & (F.col("text_digest") == chosen["digest"])
    return rows.join(chosen, same, "left_semi").dropDuplicates(["id", "text_digest"]).select("row.*")


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal digits and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
