"""Group rare spellings of a word with its common one.

Two words are near if one inserted, deleted or replaced character turns one
into the other. To find all near words without comparing every pair, the
shorter of two words is cut into two chunks and the longer gives the runs of
characters that start at most one place from where a chunk starts. One edit
leaves a chunk intact, so near words share it.

Thousands of words can share half of their characters. What is left of both
words beside the shared chunk still differs by one edit, so it is cut into two
chunks in the same way, and words meet only where one of these is shared as
well. Every pair that meets is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize

MIN_LENGTH = 7
MIN_COUNT = 2
FORM_RATIO = 10

# Latin letters without and with accents, ASCII and Latin-1.
LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(documents: DataFrame) -> DataFrame:
    """(doc_id, word): every run of Latin letters in the texts, with A-Z in lower case."""
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0))).alias("run"))
    ascii_only = F.octet_length("run") == F.length("run")
    return runs.select("doc_id", F.when(ascii_only, F.lower("run")).otherwise(F.translate("run", _UPPER, _LOWER)).alias("word"))


def _keys(length: Column, shift: int) -> Column:
    """What a word shares with a near one that has ``length`` characters and is the shorter one by ``shift``.

    With shift 0 these are the word's own chunks, as long as ``length`` is its
    own length. Each key joins a chunk with a chunk of what is left.
    """

    def piece(start: Column, end: Column, moved: bool) -> Column:
        return F.substring("word", start + (1 + shift * moved), end - start)

    half = F.floor(length / 2).cast("int")
    early, late = F.floor(half / 2).cast("int"), half + F.floor((length - half) / 2).cast("int")
    zero = F.lit(0)
    first, second = piece(zero, half, False), piece(half, length, True)
    rest = (
        (first, piece(half, late, False)),
        (first, piece(late, length, True)),
        (second, piece(zero, early, False)),
        (second, piece(early, half, True)),
    )
    return F.array(*(F.xxhash64(F.lit(i), length, chunk, other) for i, (chunk, other) in enumerate(rest)))


def near_words(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n) for all pairs of the different given (word, n) that are one edit apart, each pair once."""
    length = F.length("word")
    chunks = words.select(F.explode(_keys(length, 0)).alias("key"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    grams = words.select(F.explode(F.concat(_keys(length, 0), _keys(length - 1, 1))).alias("key"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return chunks.join(grams, "key").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following the given (word, form) ends. Each round doubles the steps taken."""
    current = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = materialize(current.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        current = moved.select("word", "root")
        if moved.where("_moved").isEmpty():
            return current


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of every different word in the column ``word``.

    ``n`` counts its rows. Words of fewer than ``min_length`` characters or
    with fewer than ``min_count`` rows are left out, also as near words.
    ``form`` is the near word with the most rows, the first in code-point
    order of several, if it has at least ``ratio`` times as many as the word;
    otherwise NULL. ``root`` is the last word reached by going from form to
    form. NULL words are ignored, no rows give no rows, and so do other
    columns. ``min_length`` is at least 4, so that no chunk is empty.
    """
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = materialize(counted.where(F.col("n") >= min_count))
    pairs = materialize(near_words(vocabulary))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    best = F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form"))).alias("best")
    near = both.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.less") >= ratio * F.col("n")
    formed = materialize(
        vocabulary.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.form")).alias("form"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
