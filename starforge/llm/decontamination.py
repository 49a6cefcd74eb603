"""Find benchmark passages inside documents, small edits included.

By the q-gram lemma, text within ``k`` edits of a passage of length ``m``
shares at least ``m - q + 1 - k * q`` character q-grams with it, and all of
them lie on diagonals (place in the document minus place in the passage) that
are at most ``k`` apart. Shared q-grams are counted in diagonal bands that
overlap by half, so one band always holds them all; bands that reach the bound
are verified by an alignment that stays inside the band.

The benchmark is a stated set of passages: it is sent to the executors in
blocks of at most ``BLOCK_BYTES``, and each block scans the documents once,
without a shuffle. Texts are compared character by character, without regard
to case in any script and with white space runs as one space. Only the q-grams
see each character as one byte; the alignment undoes what that mixes up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.text import chunks

Q = 8
EDIT_RATE = 0.08
BLOCK_BYTES = 2_000_000
MATCHES = 1 << 20

_HITS = "doc_id long, item_id long, edits int, begin long"
_FILTER_BITS = 22


def _normal(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the case-folded texts with single spaces, and the offsets of the rows; NULL is empty."""
    texts = [(t or b"").decode("utf-8", "replace").casefold() for t in column.cast(pa.binary()).to_pylist()]
    offsets = np.cumsum([0, *map(len, texts)])
    folded = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")
    space = (folded == 32) | (folded >= 9) & (folded <= 13)
    folded = np.where(space, np.uint32(32), folded)
    keep = np.ones(len(folded), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[offsets[:-1][offsets[:-1] < len(folded)]] = True
    return folded[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def _grams(text: np.ndarray) -> np.ndarray:
    """The 8 characters from every position on, a byte each, as one number."""
    grams = (text ^ text >> 8 ^ text >> 16).astype(np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        grams = grams[:-step] | grams[step:] << np.uint64(8 * step)
    return grams


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of ``keys`` in order, and the sum of the counts of each."""
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    opens = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    return keys[:, opens], np.add.reduceat(counts[order], opens)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


class Passages:
    """The q-grams of a block of passages, with what each passage needs to be found."""

    def __init__(self, item_ids: list[int | None], texts: list[str], edit_rate: float = EDIT_RATE):
        data, offsets = _normal(pa.array([t.strip(" \t\n\v\f\r") for t in texts], type=pa.string()))
        self.items = [data[a:b] for a, b in zip(offsets, offsets[1:])]
        known = [i for i, t in enumerate(self.items) if len(t) >= Q]
        self.item_ids, self.items = [item_ids[i] for i in known], [self.items[i] for i in known]
        length = np.array([len(t) for t in self.items], dtype=np.int64)
        self.edits = np.minimum((length * edit_rate).astype(np.int64), (length - Q) // Q)
        self.least = length - Q + 1 - self.edits * Q
        grams = [_grams(t) for t in self.items]
        sizes = np.array([len(g) for g in grams], dtype=np.int64)
        owner = np.repeat(np.arange(len(grams)), sizes)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        every = np.concatenate(grams) if grams else np.zeros(0, dtype=np.uint64)
        order = np.argsort(every, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[_slot(self.grams)] = True

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(row, item, edits, begin) of the best place of each passage in each row of the given texts."""
        if len(data) < Q or not len(self.grams):
            return []
        grams = _grams(data)
        maybe = np.flatnonzero(self.filter[_slot(grams)])
        at = np.minimum(np.searchsorted(self.grams, grams[maybe]), len(self.grams) - 1)
        same = self.grams[at] == grams[maybe]
        where, at = maybe[same], at[same]
        row = np.searchsorted(offsets, where, side="right") - 1
        whole = where + Q <= offsets[row + 1]
        where, at, row = where[whole], at[whole], row[whole]
        times = self.count[at]
        keys, shared = np.zeros((3, 0), dtype=np.int64), np.zeros(0, dtype=np.int64)
        done = 0
        while done < len(where):
            # A text may repeat what a passage repeats, so matches are counted a bounded number at a time.
            upto = done + max(1, int(np.searchsorted(np.cumsum(times[done : done + MATCHES]), MATCHES, side="right")))
            some = slice(done, upto)
            posting = np.repeat(self.first[at[some]] - np.cumsum(times[some]) + times[some], times[some]) + np.arange(times[some].sum())
            item = self.owner[posting]
            diagonal = np.repeat(where[some] - offsets[row[some]], times[some]) - self.place[posting]
            band = diagonal // (self.edits[item] + 1)
            met = np.stack([np.repeat(row[some], times[some]), item, band])
            keys, shared = _sums(np.concatenate([keys, met, met - [[0], [0], [1]]], axis=1), np.concatenate([shared, np.ones(2 * len(item), dtype=np.int64)]))
            done = upto
        dense = np.flatnonzero(shared >= self.least[keys[1]])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for row_, item_, band_ in keys[:, dense].T.tolist():
            found = self._align(data[offsets[row_] : offsets[row_ + 1]], item_, band_)
            if found and found < best.get((row_, item_), (1 << 30, 0)):
                best[row_, item_] = found
        return [(row_, item_, *found) for (row_, item_), found in best.items()]

    def _align(self, text: np.ndarray, item: int, band: int) -> tuple[int, int] | None:
        """Fewest edits between the passage and any stretch of the text inside the band, if within the budget."""
        passage, edits = self.items[item], int(self.edits[item])
        low, width = band * (edits + 1), 2 * (edits + 1) + 2 * edits
        start = low - edits
        exact = text[max(0, start) : max(0, start) + len(passage) + width].tobytes().find(passage.tobytes())
        if exact >= 0 and exact % text.itemsize == 0:
            return 0, max(0, start) + exact // text.itemsize
        padded = np.zeros(len(passage) + width, dtype=text.dtype)
        source = text[max(0, start) : max(0, start + len(padded))]
        padded[max(0, -start) : max(0, -start) + len(source)] = source
        steps = np.arange(width)
        cost = np.zeros(width, dtype=np.int64)
        for i, char in enumerate(passage.tolist()):
            change = cost + (padded[i : i + width] != char)
            change[:-1] = np.minimum(change[:-1], cost[1:] + 1)
            cost = np.minimum.accumulate(change - steps) + steps
            if cost.min() > edits:
                return None
        return int(cost.min()), max(0, start + int(cost.argmin()))


def _blocks(benchmark: DataFrame, edit_rate: float) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select(F.col("item_id").cast("long"), "text").collect()
        yield Passages([r[0] for r in rows], [r[1] or "" for r in rows], edit_rate)


def find_leaks(documents: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """(doc_id, item_id, edits, begin): every benchmark passage that a document holds.

    ``edits`` is the fewest single-character edits between the passage and the
    document's text, at most ``edit_rate`` of the passage's length, and
    ``begin`` is about where it starts in the folded text. Passages of fewer
    than 8 characters and NULL texts match nothing. Passages without an
    item_id are reported with a NULL item_id. Repeated rows are reported one
    by one; empty tables give no rows.
    """

    def scan(passages: Passages) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, "text"):
                found = passages.find(*_normal(batch.column("text")))
                ids = batch.column("doc_id").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[r] for r, _, _, _ in found], type=pa.int64()),
                        pa.array([passages.item_ids[i] for _, i, _, _ in found], type=pa.int64()),
                        pa.array([e for _, _, e, _ in found], type=pa.int32()),
                        pa.array([b for _, _, _, b in found], type=pa.int64()),
                    ],
                    names=["doc_id", "item_id", "edits", "begin"],
                )

        return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, _HITS)

    found = [scan(p) for p in _blocks(benchmark, edit_rate)]
    return reduce(DataFrame.unionByName, found) if found else documents.sparkSession.createDataFrame([], _HITS)


def drop_leaks(documents: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage."""

    def clean(passages: Passages) -> Column:
        # Only the texts go to Python, and only the answer comes back.
        @F.arrow_udf("boolean")
        def without(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                found = [np.ones(0, dtype=bool)]
                for part in chunks([pa.record_batch([texts], names=["text"])], "text"):
                    found.append(np.ones(part.num_rows, dtype=bool))
                    found[-1][[hit[0] for hit in passages.find(*_normal(part.column("text")))]] = False
                yield pa.array(np.concatenate(found))

        return without(F.col("text").cast("string"))

    for passages in _blocks(benchmark, edit_rate):
        documents = documents.where(clean(passages))
    return documents


def leaks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the passage and its edits."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
