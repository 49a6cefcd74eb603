"""Identify a document's language by how few known phrases it takes to write it.

For each language, a suffix automaton of labelled text recognises every
substring of that text. A document is parsed greedily into the longest phrases
that each automaton knows. The number of phrases, weighted by the logarithm of
the reference text's length, estimates the cross-entropy with that language;
the language with the lowest estimate wins.

Texts are read as words in lower case with single spaces between them. The
references are the whole texts of up to ``SAMPLE_DOCUMENTS`` labelled
documents for each language, those of at most ``SAMPLE_CHARS`` characters
first.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.text import chunks, held

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 20
SAMPLE_CHARS = 4_000

_WORD = re.compile(r"[^\W\d_]+")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from training: crc32 of its id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


class SuffixAutomaton:
    """Recognises every substring of a text."""

    def __init__(self, text: str):
        follow: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for char in text:
            state = len(follow)
            follow.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and char not in follow[at]:
                follow[at][char] = state
                at = link[at]
            if at >= 0:
                target = follow[at][char]
                if length[at] + 1 == length[target]:
                    link[state] = target
                else:
                    copy = len(follow)
                    follow.append(dict(follow[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    while at >= 0 and follow[at].get(char) == target:
                        follow[at][char] = copy
                        at = link[at]
                    link[target] = link[state] = copy
            last = state
        # From here on a state is the map from its next characters to the states they lead to.
        for steps in follow:
            steps.update({char: follow[to] for char, to in steps.items()})
        self.start = follow[0]

    def phrases(self, text: str) -> int:
        """Number of longest known phrases that spell the text; an unknown character is a phrase of its own."""
        start, nowhere = self.start, {}
        state, count = nowhere, 0
        for char in text:
            state = state.get(char)
            if state is None:
                count += 1
                state = start.get(char, nowhere)
        return count


def letters(text: str | None) -> str:
    """The words of a text in lower case, one space apart; signs such as fractions are no letters."""
    words = " ".join(_WORD.findall(text.lower())) if text else ""
    if words and not words.replace(" ", "").isalpha():
        words = " ".join("".join(c if c.isalpha() or c == " " else "" for c in words).split())
    return words


def _automata(references: tuple[tuple[str, str], ...]) -> list[tuple[str, float, SuffixAutomaton]]:
    return held(references, lambda: [(name, math.log2(len(text) + 2), SuffixAutomaton(text)) for name, text in references])


def identify(text: str | None, references: tuple[tuple[str, str], ...]) -> tuple[str, float]:
    """The language of a text and how clearly it wins, from 0.5 to 1; ``und`` and 0 without letters."""
    words = letters(text)
    if not words or not references:
        return UNKNOWN, 0.0
    costs = sorted((automaton.phrases(f" {words} ") * weight, name) for name, weight, automaton in _automata(references))
    return costs[0][1], costs[1][0] / (costs[0][0] + costs[1][0]) if len(costs) > 1 else 1.0


def learn_references(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> tuple[tuple[str, str], ...]:
    """(language, reference text) from ``sample`` labelled documents of each language outside the held-out part."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    order = Window.partitionBy("lang").orderBy("_long", F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang", (F.length("text") > chars).alias("_long")).withColumn("_place", F.row_number().over(order))
    ids = [r["doc_id"] for r in chosen.where(F.col("_place") <= sample).select("doc_id").collect()]
    texts: dict[str, list[str]] = {}
    for row in labelled.where(F.col("doc_id").isin(ids)).select("lang", "text", "doc_id").orderBy("doc_id", "text").toLocalIterator():
        texts.setdefault(row["lang"], []).append(letters(row["text"]))
    return tuple((lang, f" {' '.join(texts[lang])} ") for lang in sorted(texts))


def identify_languages(documents: DataFrame, references: tuple[tuple[str, str], ...]) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, judged by its whole text alone.

    NULL texts and texts without letters are ``und`` with score 0, and so is
    everything when there are no references. Repeated rows are judged one by
    one; no rows give no rows; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = [identify(t, references) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], type=pa.string()), pa.array([f[1] for f in found], type=pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )


def keep_identified(documents: DataFrame, references: tuple[tuple[str, str], ...]) -> DataFrame:
    """The documents, with all their columns, whose language can be told; all of them if there are no references."""
    if not references:
        return documents

    # Only the texts go to Python, and only the answer comes back.
    @F.arrow_udf("boolean")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((identify(t.as_py(), references)[0] != UNKNOWN for t in texts), type=pa.bool_())

    return documents.where(identified(F.col("text").cast("string")))


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the labels is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify_languages(documents, learn_references(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
