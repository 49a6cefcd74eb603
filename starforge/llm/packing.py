"""Pack tokenized documents into sequences of a fixed length.

Only the number of pieces of each length matters for a good packing, and
there are at most ``capacity`` lengths. Best-fit decreasing therefore runs on
that histogram: it fills thousands of equal sequences in one step and yields
a short plan that says where the n-th piece of each length goes. The pieces
then find their places by joining the plan on their rank within their length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.ranks import bucket_count, number_rows
from starforge.llm.text import chunks, held
from starforge.session import materialize

CAPACITY = 1024
END_ID = 2
CACHED_WORDS = 300_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLAN = "length long, first long, stop long, sequence long, offset long"
# Texts that are tokenized whole: with a special token, a NUL, or a space inside or at the end of a longer run of white space.
_WHITE = r"[\x09-\x0D\x1C-\x1F\x{85}\pZ]"
_WHOLE = rf"<\||\x00|{_WHITE} (?:{_WHITE}|\z)"


class WordTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    A single space between two other characters always begins a new unit of
    the byte-level tokenizer, so each space-led word is tokenized once and
    then looked up. New words are tokenized together as one line, which is
    cut again where the bytes of each word end.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        # The vocabulary writes each byte of a token as one character.
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(e.ids, dtype="<u4").tobytes()
            for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _encode_line(self, words: list[str]) -> list[bytes]:
        """Ids of words that begin with a space and do not end in white space."""
        line = self._encode(["".join(words)])[0]
        token_ends = np.cumsum(self.token_bytes[np.frombuffer(line, dtype="<u4")])
        word_ends = np.cumsum([len(word.encode()) for word in words])
        cuts = [0, *(4 * np.searchsorted(token_ends, word_ends, side="right")).tolist()]
        return [line[start:stop] for start, stop in zip(cuts, cuts[1:])]

    def _learn(self, words: list[str]) -> None:
        new = [word for word in words if word not in self.known]
        if len(self.known) > CACHED_WORDS and new:
            self.known.clear()
            new = words
        in_line, alone = [], []
        for word in new:
            (in_line if word[:1] == " " and not word[-1].isspace() else alone).append(word)
        self.known.update(zip(in_line, self._encode_line(in_line)))
        self.known.update(zip(alone, self._encode(alone)))

    def ids(self, text: str) -> bytes:
        return self.column_ids(pa.array([text]))[0]

    def column_ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; NULL and empty texts have none."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _WHOLE)
        split = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), " ", "\0 "), "\0")
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(different)
        known = [self.known[word] for word in different]
        found = [known[at] for at in words.indices.to_numpy().tolist()]
        bounds = split.offsets.to_numpy().tolist()
        out = [b"".join(found[start:stop]) for start, stop in zip(bounds, bounds[1:])]
        rest = np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist()
        for at, ids in zip(rest, self._encode(texts.take(pa.array(rest, type=pa.int64())).to_pylist())):
            out[at] = ids
        return out


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that known words stay known.

    Spark already runs a task per core, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return held(path, lambda: WordTokenizer(path))


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every document's token ids, ended by ``end_id``, cut into pieces of at most ``capacity`` ids.

    All pieces but the first are full. NULL and empty texts are just the end id.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in chunks(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.column_ids(batch.column("text"))):
                ids += end
                total = len(ids) // 4
                start, stop = 0, total % capacity or capacity
                piece = 0
                while start < total:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    piece, start, stop = piece + 1, stop, stop + capacity
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, _PIECES)


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts: rows (length, first, stop, sequence, offset).

    Pieces ``first`` to ``stop - 1`` of a length go to consecutive sequences
    from ``sequence`` on, each at ``offset``.
    """
    room: list[int] = []
    open_sequences: dict[int, list[tuple[int, int]]] = {}
    plan, made = [], 0

    def leave(space: int, first: int, count: int) -> None:
        if space and count:
            if space not in open_sequences:
                insort(room, space)
            open_sequences.setdefault(space, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        placed, total = 0, histogram[length]
        while placed < total:
            at = bisect_left(room, length)
            if at == len(room):
                count = max(1, (total - placed) // (capacity // length))
                space, first, have = capacity, made, count
                made += count
            else:
                space = room[at]
                first, have = open_sequences[space].pop()
                if not open_sequences[space]:
                    del open_sequences[space], room[at]
                count = min(have, total - placed)
            plan.append((length, placed, placed + count, first, capacity - space))
            leave(space - length, first, count)
            leave(space, first + count, have - count)
            placed += count
    return plan


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every piece of every document.

    The pieces of a sequence follow each other without gaps. Repeated rows
    are packed one by one; no rows give no rows; other columns are ignored.
    The histogram and the plan that reach the driver are bounded by
    ``capacity``, not by the number of documents.
    """
    spark = documents.sparkSession
    pieces = materialize(token_pieces(documents, tokenizer_path, capacity, end_id))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_sequences(histogram, capacity), _PLAN)
    buckets = bucket_count(sum(histogram.values()))
    ranked = number_rows(
        pieces, "rank", ["length"], F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)), ["doc_id", "piece", "ids_crc32"]
    )
    inside = (ranked["length"] == plan["length"]) & (ranked["rank"] >= plan["first"]) & (ranked["rank"] < plan["stop"])
    return ranked.join(F.broadcast(plan), inside).select(
        "doc_id",
        "piece",
        "start",
        ranked["length"],
        "ids_crc32",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
        "offset",
    )


def pack_query(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place of every document piece in training sequences of 1,024 tokens."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path or default_tokenizer())


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
