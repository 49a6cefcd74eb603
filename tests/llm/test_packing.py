"""Packing keeps every token and wastes little room."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starforge.llm.packing import WordTokenizer, default_tokenizer, pack, plan_sequences


def test_word_by_word_ids_equal_the_whole_texts(data_root):
    rng = random.Random(4)
    whole, words = Tokenizer.from_file(default_tokenizer()), WordTokenizer(default_tokenizer())
    parts = ["a", "Don't", "é", "日本", " ", "  ", "\n", "\t", "12", "'s", "!?", " ", "　", "\0", "<|endoftext|>", "x" * 50, "\r\n"]
    for _ in range(3000):
        text = rng.choice(("", " ")).join(rng.choices(parts, k=rng.randrange(9)))
        assert words.ids(text) == np.array(whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes(), repr(text)


def test_new_words_are_tokenized_in_one_line():
    whole, words = Tokenizer.from_file(default_tokenizer()), WordTokenizer(default_tokenizer())
    texts = ["One two, drei\n vier", None, "", "日本 é's  12a two", "ends in a space ", "a \n b <|endoftext|> c", "One two"]
    calls, encode = [], words._encode
    words._encode = lambda parts: calls.append(len(parts)) or encode(parts)
    many = " ".join(f"w{n}é," for n in range(5000))
    found = words.column_ids(pa.array([*texts, many]))
    for text, ids in zip([*texts, many], found, strict=True):
        assert ids == np.array(whole.encode(text or "", add_special_tokens=False).ids, dtype="<u4").tobytes(), repr(text)
    assert sum(calls) < 20


def test_pieces_tile_documents_and_sequences(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["one", "two", "drei"], k=int(3000 ** rng.random()))), 0) for i in range(300)]
    rows += [(900, None, 0), (901, "", 0), (902, "a", 0), (902, "a", 0), (903, "word " * 20000, 0)]
    found = pack(spark.createDataFrame(rows, "doc_id long, text string, rank int"), default_tokenizer()).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, _ in rows:
        if doc_id != 902:
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
            at = 0
            for n, piece in enumerate(sorted(pieces[doc_id], key=lambda r: r.piece)):
                assert (piece.piece, piece.start) == (n, at) and (piece.length == 1024 or n == 0)
                assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
                at += piece.length
            assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= -(-sum(r.length for r in found) // 1024) + 1


def test_plan_places_every_piece_once():
    histogram = {1024: 5, 700: 9, 324: 12, 400: 3, 1: 1000, 512: 7}
    places = sorted((length, n) for length, first, stop, *_ in plan_sequences(histogram) for n in range(first, stop))
    assert places == sorted((length, n) for length, count in histogram.items() for n in range(count))


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0
