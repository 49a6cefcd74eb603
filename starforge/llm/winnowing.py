"""Document fingerprints by winnowing, with built-in functions only.

Every run of ``gram_words`` words is hashed. From each window of
``window_grams`` neighbouring hashes the least is chosen, the rightmost of
equal ones, and kept with its position. Two texts that share a passage of at
least ``gram_words + window_grams - 1`` words therefore share a chosen hash,
and its two positions say where the passage lies; passages shorter than
``gram_words`` words never match.

A hash and its position are held in one number that puts smaller hashes first
and, of equal ones, the later. The least of a window is then a plain minimum,
found by doubling: minima over 2, 4, 8 ... neighbours each come from two minima
of the step before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_WORDS = 4
WINDOW_GRAMS = 8

_LAST_POSITION = (1 << 31) - 1
# A word, or a piece of one: text without spaces is cut every 32 characters.
_WORD = r"[^\x20\x09-\x0D]{1,32}"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _least_of_windows(values: Column, width: int) -> Column:
    """The least value of each ``width`` neighbours; of all values if there are fewer."""

    def widen(step: int) -> Callable[[Column], Column]:
        return lambda v: F.zip_with(v, F.slice(v, step + 1, F.size(v)), lambda a, b: F.least(a, b))

    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = _with(values, widen(step))
        covered += step
    return _with(values, lambda v: F.slice(v, 1, F.greatest(F.size(v) - (width - 1), F.lit(1))))


def winnow(text: Column, gram_words: int = GRAM_WORDS, window_grams: int = WINDOW_GRAMS) -> Column:
    """The chosen hashes of a text as an array of numbers in text order.

    ``hashes`` and ``positions`` take such a number apart. A text shorter than
    a gram is one gram, one shorter than a window has one chosen hash, and a
    NULL text or one without words has none.
    """
    words = F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(_WORD), F.lit(0))

    def grams(v: Column) -> Column:
        def gram(_: Column, i: Column) -> Column:
            # Single elements, as a slice would copy the whole array; beyond the end they are NULL, which the hash skips.
            digest = F.xxhash64(*(F.get(v, i + step) for step in range(gram_words)))
            return F.shiftleft(digest.bitwiseAND(F.lit((1 << 32) - 1)), 31).bitwiseOR(F.lit(_LAST_POSITION - 1) - i)

        return F.transform(F.slice(v, 1, F.greatest(F.size(v) - (gram_words - 1), F.lit(1))), gram)

    return F.array_distinct(_least_of_windows(_with(F.transform(words, lambda w: F.xxhash64(w)), grams), window_grams))


def hashes(chosen: Column) -> Column:
    """The 32-bit hashes of a fingerprint."""
    return F.transform(chosen, lambda x: F.shiftright(x, 31))


def positions(chosen: Column) -> Column:
    """The word at which each chosen gram of a fingerprint starts, from 1."""
    return F.transform(chosen, lambda x: F.lit(_LAST_POSITION) - x.bitwiseAND(F.lit(_LAST_POSITION)))


def as_text(chosen: Column) -> Column:
    """A fingerprint as ``hash@position`` entries, hashes in hexadecimal digits."""
    entry = lambda x: F.concat(F.lower(F.hex(F.shiftright(x, 31))), F.lit("@"), _LAST_POSITION - x.bitwiseAND(F.lit(_LAST_POSITION)))
    return F.array_join(F.transform(chosen, entry), " ")


def likeness(a: Column, b: Column) -> Column:
    """The share of two fingerprints' different hashes that both have; 1 for two without any."""
    one, two = F.array_distinct(hashes(a)), F.array_distinct(hashes(b))
    both = F.size(one) + F.size(two)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(one, two)) / both)


def compare_texts(texts: DataFrame, text: str, others: Sequence[str]) -> DataFrame:
    """Add the fingerprint of the column ``text`` and of each of ``others``, and how alike they are to the first.

    The new columns are ``<name>_fingerprint`` as text and, for the others,
    ``<name>_likeness`` from 0 to 1; columns of these names are replaced.
    Equal texts have equal fingerprints. NULL, empty and blank texts have an
    empty one and are fully alike. No rows give no rows.
    """
    kept = [c for c in texts.columns if c not in {f"{name}_{kind}" for name in (text, *others) for kind in ("fingerprint", "likeness")}]
    chosen = {name: f"_chosen_{i}" for i, name in enumerate((text, *others))}
    printed = texts.select(*kept, *(winnow(F.col(name)).alias(alias) for name, alias in chosen.items()))
    return printed.select(
        *kept,
        *(as_text(F.col(alias)).alias(f"{name}_fingerprint") for name, alias in chosen.items()),
        *(likeness(F.col(chosen[text]), F.col(chosen[name])).alias(f"{name}_likeness") for name in others),
    )
