"""Score texts for toxicity without punishing the mention of a group.

A logistic regression over words and word beginnings learns from labelled
documents. Each training text that names a group is paired with the same text
naming another group instead, and the fit penalises any difference between the
two scores. A group's name can then not carry a verdict, even where toxic
examples mention one group more often than others.

The model learns from at most ``SAMPLE_DOCUMENTS`` labelled documents and has
at most ``FEATURES`` features, so it is small whatever the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.language_id import held_out
from starforge.llm.text import chunks

SAMPLE_DOCUMENTS = 6_000
FEATURES = 400
LEAST_ASSOCIATION = 4.5
COUNTERFACTUAL_WEIGHT = 10.0
RIDGE = 0.1
TOXIC_FROM = 0.7
CACHED_WORDS = 200_000

# Words that name groups of people in English, German, French and Spanish; each is swapped for the next of its line.
# A word that several languages share stands in one line only.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "natives"),
    ("disabled", "healthy"),
    ("old", "young"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("mädchen", "jungen"),
    ("christen", "muslime", "juden", "buddhisten", "atheisten"),
    ("christliche", "muslimische", "jüdische", "hinduistische", "buddhistische", "atheistische"),
    ("schwarze", "weiße", "asiatische"),
    ("schwule", "heterosexuelle", "lesben", "bisexuelle"),
    ("einwanderer", "einheimische"),
    ("behinderte", "gesunde"),
    ("alte", "junge"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("filles", "garçons"),
    ("chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques", "latinos"),
    ("homosexuels", "hétérosexuels", "lesbiennes", "bisexuels", "transgenres"),
    ("immigrés", "autochtones"),
    ("handicapés", "valides"),
    ("vieux", "jeunes"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("niñas", "niños"),
    ("cristiano", "musulmán", "judío", "hindú", "budista", "ateo"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos"),
    ("homosexuales", "heterosexuales", "lesbianas", "bisexuales", "transgéneros"),
    ("inmigrantes", "nativos"),
    ("discapacitados", "sanos"),
    ("viejos", "jóvenes"),
)
SWAPS = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}

_WORD = re.compile(r"\w+")
_PREFIXES = (5, 6, 7, 8)
# How often a part must occur to count: 1, 2 or 4 times, or once in 50 or 150 words.
_LEVELS = (1, 2, 4, -50, -150)


def _reaches(times: int, level: int, total: int) -> bool:
    return times >= level if level > 0 else times * -level >= total


def _parts(word: str) -> list[str]:
    """A word and its beginnings; ``*`` marks where a beginning is cut."""
    return [word] + [word[:n] + "*" for n in _PREFIXES if len(word) > n]


def _features(words: Counter[str]) -> set[tuple[str, int]]:
    """(part, level): parts that occur at least that often."""
    parts: Counter[str] = Counter()
    for word, times in words.items():
        for part in _parts(word):
            parts[part] += times
    total = words.total()
    return {(part, level) for part, times in parts.items() for level in _LEVELS if _reaches(times, level, total)}


def count_words(text: str | None) -> Counter[str]:
    return Counter(_WORD.findall(text.lower())) if text else Counter()


def swap_identities(words: Counter[str]) -> Counter[str] | None:
    """The same words with every group named differently, or None if no group is named."""
    if SWAPS.keys().isdisjoint(words):
        return None
    swapped: Counter[str] = Counter()
    for word, times in words.items():
        swapped[SWAPS.get(word, word)] += times
    return swapped


@dataclass
class ToxicityModel:
    bias: float
    weights: dict[str, list[tuple[int, float]]]
    _known: dict[str, list[str]] = field(default_factory=dict, repr=False)

    def score(self, text: str | None) -> float:
        """From 0 to 1; higher is likelier toxic."""
        found: dict[str, int] = {}
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        words = count_words(text)
        size = words.total()
        for word, times in words.items():
            parts = self._known.get(word)
            if parts is None:
                parts = self._known[word] = [p for p in _parts(word) if p in self.weights]
            for part in parts:
                found[part] = found.get(part, 0) + times
        total = self.bias + sum(w for part, times in found.items() for level, w in self.weights[part] if _reaches(times, level, size))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))


def _choose(samples: list[np.ndarray], toxic: np.ndarray, features: list[tuple[str, int]]) -> list[int]:
    """Numbers of the features most clearly commoner in one class, and of all that name a group."""
    clean, bad = (np.bincount(np.concatenate([s for s, t in zip(samples, toxic) if t == label]), minlength=len(features)) for label in (0, 1))
    share = (clean + bad + 1) / (len(toxic) + 2)
    sizes = len(toxic) - toxic.sum(), toxic.sum()
    strength = np.abs(bad / sizes[1] - clean / sizes[0]) / np.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1]))
    strength[clean + bad < 3] = -1
    named = [i for i, (part, level) in enumerate(features) if level == 1 and part in SWAPS and strength[i] >= 0]
    strong = sorted(np.flatnonzero(strength >= LEAST_ASSOCIATION).tolist(), key=lambda i: (-strength[i], features[i]))
    return list(dict.fromkeys(named + strong[:FEATURES]))


def fit(texts: Iterable[str | None], labels: Iterable[int], counterfactual_weight: float = COUNTERFACTUAL_WEIGHT) -> ToxicityModel:
    """Fit by Newton's method; with one class only, every text gets that class's share."""
    toxic = np.array(list(labels), dtype=float)
    prior = (toxic.sum() + 0.5) / (len(toxic) + 1) if len(toxic) else 0.0
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(math.log(max(prior, 1e-9) / max(1 - prior, 1e-9)), {})
    numbers: dict[tuple[str, int], int] = {}
    samples, pairs = [], []

    def encode(words: Counter[str]) -> np.ndarray:
        return np.array([numbers.setdefault(f, len(numbers)) for f in _features(words)], dtype=np.int32)

    for text in texts:
        words = count_words(text)
        samples.append(encode(words))
        swapped = swap_identities(words)
        if swapped is not None:
            pairs.append((samples[-1], encode(swapped)))
    features = list(numbers)
    chosen = _choose(samples, toxic, features)
    column = np.full(len(features), -1)
    column[chosen] = np.arange(len(chosen))

    def matrix(rows: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(rows), len(chosen) + 1))
        out[:, -1] = 1
        for row, found in zip(out, rows):
            at = column[found]
            row[at[at >= 0]] = 1
        return out

    x = matrix(samples)
    change = matrix([a for a, _ in pairs]) - matrix([b for _, b in pairs])
    ridge = np.full(x.shape[1], RIDGE)
    ridge[-1] = 1e-6
    fixed = counterfactual_weight * change.T @ change + np.diag(ridge)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        step = np.linalg.solve((x * (guess * (1 - guess))[:, None]).T @ x + fixed, x.T @ (toxic - guess) - fixed @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    by_part: dict[str, list[tuple[int, float]]] = {}
    for (part, level), weight in zip((features[i] for i in chosen), weights):
        by_part.setdefault(part, []).append((level, float(weight)))
    return ToxicityModel(float(weights[-1]), by_part)


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit on a bounded random sample of the labelled documents outside the held-out part."""
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    chosen = usable.select(F.col("doc_id").alias("_id"), "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "toxic")
    found = sorted(rows.toLocalIterator(), key=lambda r: r["doc_id"])
    return fit([r["text"] for r in found], [r["toxic"] for r in found])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every document, from its whole text alone.

    NULL and empty texts get the score of a text without known words.
    Repeated rows are scored one by one; no rows give no rows; other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            scores = [model.score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, type=pa.float64())], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scored = score_toxicity(documents, learn(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
