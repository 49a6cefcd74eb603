"""Draw documents that look like a target text collection.

Every text is a bag of its words and word pairs, hashed into a fixed number of
buckets. How much more often a bucket occurs in the target than in the corpus
is its gain; a document's weight is the mean gain of its features. Adding
Gumbel noise to the weights and keeping the highest sums draws documents
without replacement, in proportion to the exponential of their weight.

Texts repeat their words, so each batch first interns its features in an
open-addressed table of NumPy arrays: XXH64 keys find the slot, the bytes
themselves confirm it, and bucket and count are worked out once per slot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.byte_hashes import crc32, xxh64
from starforge.llm.text import chunks, text_bytes, word_bounds
from starforge.operators.keys import surrogate_keys
from starforge.session import materialize

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 25
SEED = 7

BLOCK_WORDS = 1 << 18

# What a byte counts as: a digit, a letter with A-Z in lower case, any byte of a non-ASCII character, or a space.
_READ_AS = np.full(256, ord(" "), dtype=np.uint8)
for _kept in (range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1), range(128, 256)):
    _READ_AS[_kept] = _kept
_READ_AS[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)


class Words:
    """The words of a batch of texts, laid out one space apart so that each run of words is one run of bytes."""

    def __init__(self, column: pa.Array):
        data, offsets = text_bytes(column)
        data = _READ_AS[data]
        starts, ends, self.first = word_bounds(data, offsets)
        sizes = ends - starts
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        self.data = np.full(len(data) + len(starts) + 8, ord(" "), dtype=np.uint8)
        letters = data[data != ord(" ")]
        self.data[np.arange(len(letters)) + np.repeat(np.arange(len(starts)), sizes)] = letters
        self.text = np.repeat(np.arange(len(column)), np.diff(self.first))

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(text, start, end) of every word and every pair of neighbours, in blocks of bounded size."""
        for begin in range(0, len(self.starts), BLOCK_WORDS):
            one = np.arange(begin, min(begin + BLOCK_WORDS, len(self.starts)))
            two = one[one + 1 < len(self.starts)]
            two = two[self.text[two] == self.text[two + 1]]
            yield (
                np.concatenate((self.text[one], self.text[two])),
                np.concatenate((self.starts[one], self.starts[two])),
                np.concatenate((self.ends[one], self.ends[two + 1])),
            )


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the ``sizes`` bytes from ``a`` on equal those from ``b`` on, eight at a time."""
    eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    same = np.ones(len(a), dtype=bool)
    left = np.arange(len(a))
    done = 0
    while len(left):
        beyond = np.clip(done + 8 - sizes[left], 0, 7).astype(np.uint64) * np.uint64(8)
        same[left] &= (eight[a[left] + done] ^ eight[b[left] + done]) << beyond == 0
        done += 8
        left = left[same[left] & (sizes[left] > done)]
    return same


def intern(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slot of each occurrence, an occurrence in each slot or -1): equal byte runs share a slot."""
    keys = xxh64(data, starts, ends - starts)
    size = 1 << max(4, int(2 * len(keys)).bit_length())
    owner = np.full(size, -1, dtype=np.int64)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    lengths = ends - starts
    left = np.arange(len(keys))
    while len(left):
        free = left[owner[slots[left]] < 0]
        owner[slots[free]] = free
        held = owner[slots[left]]
        equal = (keys[held] == keys[left]) & (lengths[held] == lengths[left])
        equal[equal] = _same_bytes(data, starts[held[equal]], starts[left[equal]], lengths[left[equal]])
        left = left[~equal]
        slots[left] = (slots[left] + 1) & (size - 1)
    return slots, owner


def _buckets(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each slot that is taken; 0 for free ones."""
    found = np.zeros(len(owner), dtype=np.int64)
    taken = np.flatnonzero(owner >= 0)
    first = owner[taken]
    found[taken] = crc32(data, starts[first], ends[first] - starts[first]) % buckets
    return found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; only these totals reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in chunks(batches, "text"):
            words = Words(batch.column("text"))
            for _, starts, ends in words.features():
                slots, owner = intern(words.data, starts, ends)
                counts = np.bincount(slots, minlength=len(owner))
                total += np.bincount(_buckets(words.data, starts, ends, owner, buckets), weights=counts, minlength=buckets).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    rows = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    sums = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log of how much more frequent each bucket is in the target, with one added to every count."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log(float(t + 1) * (all_corpus + buckets) / (float(s + 1) * (all_target + buckets))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        dtype=np.int64,
    )


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the floored mean gain of each document's features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = Words(batch.column("text"))
            total, count = np.zeros((2, batch.num_rows), dtype=np.int64)
            for text, starts, ends in words.features():
                slots, owner = intern(words.data, starts, ends)
                gain = gains[_buckets(words.data, starts, ends, owner, len(gains))][slots]
                np.add.at(total, text, gain)
                count += np.bincount(text, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(count), pa.array(total // np.maximum(count, 1))],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every document.

    ``rank`` counts the drawn documents from 1: ``percent`` of those with at
    least ``min_words`` words, rounded down, by falling score and then by
    doc_id. It is NULL for all others. Texts are read without regard to the
    case of A-Z. A NULL or empty text has no features and weight 0. Rows that
    repeat a doc_id are drawn one by one and share their noise, as do rows
    without a doc_id; no rows give no rows; columns other than doc_id and text
    are ignored. Without a target text every gain follows from the corpus
    alone.
    """
    weighed = weigh(documents, bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets)))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(share)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("_eligible", F.col("n_words") >= min_words)
    # Numbering reads its rows twice, so the texts are weighed before it.
    placed = surrogate_keys(materialize(scored), "rank", [F.col("_eligible").desc(), F.col("score").desc(), "doc_id"])
    drawn = placed.where("_eligible").count() * percent // 100
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def resample_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to look like the benchmark's texts; the others have no rank."""
    drawn = resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
