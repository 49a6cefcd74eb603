"""Text expressions: code decoding, padding tests and key normalisation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col) -> Column:
    """Accept a column name or a ``Column``."""
    return F.col(col) if isinstance(col, str) else col


def normalized_code(col) -> Column:
    """Code text compared case-insensitively and without surrounding spaces."""
    return F.upper(F.trim(as_column(col)))


def decode(col, mapping: Mapping[str, str], default: str | None = "n/a") -> Column:
    """Map free-text codes to labels.

    Each key of ``mapping`` is an upper-case code; the input is trimmed of
    spaces and upper-cased before comparison. Anything unmatched, blank or
    NULL becomes ``default``.
    """
    code = normalized_code(col)
    expr = None
    for key, label in mapping.items():
        cond = code == F.lit(key.upper())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def is_blank(col) -> Column:
    """True for NULL or for text that is empty once spaces are trimmed."""
    c = as_column(col)
    return c.isNull() | (F.trim(c) == F.lit(""))


def padded(col) -> Column:
    """True when text has a leading or a trailing space; NULL never flags."""
    c = as_column(col)
    return F.coalesce(c != F.trim(c), F.lit(False))


def trailing_key(col) -> Column:
    """Join key that ignores trailing spaces; leading spaces and case matter."""
    return F.rtrim(as_column(col))


def blank_as_empty_concat(*parts) -> Column:
    """Concatenate, reading each NULL part as an empty string."""
    return F.concat(*[F.coalesce(as_column(p), F.lit("")) for p in parts])
