"""Remove passages that already occur in an earlier document.

Every run of ``window`` words is an edge of a de Bruijn graph whose nodes are
the runs of ``window - 1`` words. A word goes when an edge over it also starts
in a document with a smaller doc_id. Sending every edge through a shuffle
would multiply the corpus, so edges are first grouped into short paths. Nodes
and their degrees are not built, and paths are not linked into longer ones:
what is cut depends only on where else each edge occurs.

1. Neighbouring edges that share the same least ``ANCHOR_WORDS``-word hash
   form one path, found without looking beyond the document. All places where
   an edge occurs put it in a path with the same anchor.
2. Grouping by anchor shows which anchors more than one document has. A bit
   filter of fixed size keeps most other paths out of all later shuffles; what
   it lets through in error changes no result.
3. Equal paths are settled as a whole: every document but the first that has
   the path repeats all of its edges.
4. Only where an anchor has several paths, at the ends of repeated passages,
   are the single edges of each path's first document hashed and settled.
5. The coordinates of the settled edges are brought to their documents, where
   overlapping edges merge into the spans that are cut.

Paths and edges are told apart by two independent 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starforge.llm.storage import store
from starforge.llm.text import Runs, chunks, mix, text_bytes, word_bounds, word_hashes

WINDOW_WORDS = 13
ANCHOR_WORDS = 5

_SPAN_BITS = 8
_FILTER_BITS = 26


def _table(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def _doc_ids(batch: pa.RecordBatch) -> np.ndarray:
    return pc.fill_null(batch.column("doc_id"), 0).to_numpy()


def _anchor_filter(anchors: DataFrame) -> np.ndarray:
    """``2 ** _FILTER_BITS`` bits, of which every anchor sets one, whatever their number."""
    slot = F.shiftrightunsigned("anchor", 64 - _FILTER_BITS)
    bit = F.expr("shiftleft(1L, int(slot & 63))")
    rows = anchors.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (_FILTER_BITS - 6), dtype=np.int64)
    bits[rows["place"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def _passes(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    slot = anchors >> np.uint64(64 - _FILTER_BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _paths(documents: DataFrame, window: int, wanted: np.ndarray | None = None) -> DataFrame:
    """(doc_id, span, anchor, path): the short paths of each document, or those whose anchor passes the filter.

    ``span`` holds the word at which the first edge starts and the number of edges.
    """
    grams = window - ANCHOR_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, first = word_bounds(data, offsets)
            count = len(starts) - window + 1
            if count <= 0:
                continue
            runs = Runs(word_hashes(data, starts, ends))
            at = np.arange(len(starts) - ANCHOR_WORDS + 1)
            gram = runs.hashes(at, at + ANCHOR_WORDS)
            least, place = gram[:count].copy(), np.arange(count)
            for step in range(1, grams):
                other = gram[step : step + count]
                less = other < least
                least[less] = other[less]
                place[less] = np.flatnonzero(less) + step
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            edges = np.flatnonzero(owner[:count] == owner[window - 1 :])
            if not len(edges):
                continue
            opens = np.concatenate(([True], (place[edges[1:]] != place[edges[:-1]]) | (owner[edges[1:]] != owner[edges[:-1]])))
            head = edges[opens]
            size = np.diff(np.append(np.flatnonzero(opens), len(edges)))
            anchor = mix(least[head])
            if wanted is not None:
                kept = _passes(wanted, anchor)
                head, size, anchor = head[kept], size[kept], anchor[kept]
            rows = owner[head]
            yield _table(
                {
                    "doc_id": _doc_ids(batch)[rows],
                    "span": (head - first[rows]) << _SPAN_BITS | size,
                    "anchor": anchor.view(np.int64),
                    "path": runs.hashes(head, head + size + window - 1, seed=1).view(np.int64),
                }
            )

    return documents.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(run, "doc_id long, span long, anchor long, path long")


def _flat_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and number of edges of every listed span."""
    lengths = np.array([len(x) if x.is_valid else 0 for x in column], dtype=np.int64)
    spans = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return np.repeat(np.arange(len(column)), lengths), spans >> _SPAN_BITS, spans & ((1 << _SPAN_BITS) - 1)


def _edges(marked: DataFrame, window: int) -> DataFrame:
    """(doc_id, span, edge, check): the single edges of the spans listed for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks((b.filter(b.column("spans").is_valid()) for b in batches), "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, first = word_bounds(data, offsets)
            rows, begin, size = _flat_spans(batch.column("spans"))
            if not len(rows):
                continue
            runs = Runs(word_hashes(data, starts, ends))
            inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            row, at = np.repeat(rows, size), np.repeat(begin, size) + inside
            word = first[row] + at
            yield _table(
                {
                    "doc_id": _doc_ids(batch)[row],
                    "span": at << _SPAN_BITS | 1,
                    "edge": runs.hashes(word, word + window, seed=2).view(np.int64),
                    "check": (runs.hashes(word, word + window // 2, seed=3) ^ runs.hashes(word + window // 2, word + window, seed=4)).view(np.int64),
                }
            )

    return marked.mapInArrow(run, "doc_id long, span long, edge long, check long")


def _cut(text: bytes, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> str:
    """The text without the marked words; what lies between kept neighbours stays as it was."""
    kept = np.flatnonzero(~gone)
    if not len(kept):
        return ""
    breaks = np.flatnonzero(np.diff(kept) > 1)
    heads, tails = kept[np.append(0, breaks + 1)], kept[np.append(breaks, len(kept) - 1)]
    return b" ".join(text[starts[a] : ends[b]] for a, b in zip(heads, tails)).decode("utf-8", "replace")


def _remove(marked: DataFrame, window: int, schema: StructType) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, first = word_bounds(data, offsets)
            rows, begin, size = _flat_spans(batch.column("spans"))
            change = np.zeros(len(starts) + 1, dtype=np.int64)
            word = first[rows] + begin
            np.add.at(change, word, 1)
            np.add.at(change, word + size + window - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            before = np.concatenate(([0], np.cumsum(gone)))
            removed = before[first[1:]] - before[first[:-1]]
            texts = batch.column("text").to_pylist()
            for row in np.flatnonzero(removed):
                words = slice(first[row], first[row + 1])
                shift = offsets[row]
                body = data[shift : offsets[row + 1]].tobytes()
                texts[row] = _cut(body, starts[words] - shift, ends[words] - shift, gone[words])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, type=pa.string()), batch.column("rest"), pa.array(np.diff(first)), pa.array(removed)],
                names=[f.name for f in schema],
            )

    return marked.mapInArrow(run, schema)


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text, rest, n_words, n_removed): documents without the passages an earlier one has.

    ``rest`` is a struct of all other columns, so their names cannot clash.
    What repeats is judged on the texts as given, not on what is left of
    them. Documents shorter than a window, empty and NULL texts stay as they
    are, and so do rows without a doc_id. Repeats inside one document stay.
    Rows that repeat a doc_id are treated alike. No rows give no rows.
    """
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    docs = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        (F.struct(*others) if others else F.lit(None).cast("int")).alias("rest"),
    )
    extent = F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    common = _paths(docs, window).groupBy("anchor").agg(*extent).where("first_doc < last_doc")
    places = _paths(docs, window, _anchor_filter(common))
    paths = places.groupBy("anchor", "path").agg(*extent)
    forks = paths.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("branching"))
    useful = paths.join(forks, "anchor").where("branching OR first_doc < last_doc").select("path", "first_doc", "branching")
    repeats = F.col("doc_id") > F.col("first_doc")
    found = store(places.select("doc_id", "span", "path").join(useful, "path").where(repeats | F.col("branching")).select("doc_id", "span", repeats.alias("settled")), "repeated-paths")

    # Both joins with the texts are left joins over the same columns, so that the texts are shuffled once.
    branching = found.where("NOT settled").groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    edges = _edges(docs.join(branching, "doc_id", "left"), window)
    firsts = edges.groupBy("edge", "check").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    single = edges.join(firsts, ["edge", "check"]).where("doc_id > first_doc").select("doc_id", "span")
    cuts = found.where("settled").select("doc_id", "span").unionByName(single).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    schema = StructType(
        [StructField("doc_id", LongType()), StructField("text", StringType()), docs.schema["rest"], StructField("n_words", LongType()), StructField("n_removed", LongType())]
    )
    return _remove(docs.join(cuts, "doc_id", "left"), window, schema)


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with the columns they came with, less the passages an earlier one has; ``n_chars`` follows the text."""
    left = remove_repeated_passages(documents)
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*(own.get(c, F.col("rest")[c]).alias(c) for c in documents.columns))


def repeated_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, words removed as repeats, and a digest of the words kept."""
    left = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(spaced).cast("binary"), 256).alias("kept_sha256"))
