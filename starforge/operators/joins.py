"""Left joins used to enrich rows and to swap natural keys for surrogates.

Joins never force a broadcast blindly. ``broadcast_if_small`` counts the
(already projected) side first and broadcasts it only below a row bound;
above it the join stays a shuffle join, where adaptive execution can still
switch strategy and split skewed partitions of the large side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import trailing_key
from starforge.session import materialize

# Rows up to which a narrow lookup side is broadcast, and the estimated size
# in bytes it must also stay under.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 256 * 1024 * 1024

# Words of 64 bits in the filter that ``match_keys`` broadcasts for large key sets.
FILTER_WORDS = 1 << 20

# Estimated bytes per value by Spark SQL type name, for the size bound.
VALUE_BYTES = {"string": 32, "bigint": 8, "double": 8, "timestamp_ntz": 8, "timestamp": 8, "int": 4, "date": 4, "boolean": 1}


def row_bytes(df: DataFrame) -> int:
    """Estimated in-memory width of one row of ``df``."""
    return 16 + sum(VALUE_BYTES.get(f.dataType.simpleString(), 16) for f in df.schema.fields)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its counted rows stay under ``max_rows``
    and their estimated size under ``max_bytes``.

    The count is an action, so pass a narrow, cheap-to-scan side (a stored or
    checkpointed dimension projected to its join columns). Above either bound
    the join stays a shuffle join.
    """
    rows = df.count()
    return F.broadcast(df) if rows <= max_rows and rows * row_bytes(df) <= max_bytes else df


def sized_lookup(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` for broadcast if small, or else for a merge join.

    Without that hint Spark goes by the size of the files. Well compressed,
    millions of rows look small there, and every task would hold all of them.
    """
    lookup = broadcast_if_small(df, max_rows)
    return df.hint("merge") if lookup is df else lookup


def enrich(
    df: DataFrame,
    other: DataFrame,
    left_key: str,
    right_key: str,
    cols: Sequence[str],
    trailing_spaces: bool = True,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Left equi-join ``other``'s ``cols`` onto ``df``.

    A miss gives NULLs; duplicate right keys multiply rows. With
    ``trailing_spaces`` the string keys compare with trailing spaces ignored.
    """
    lk = trailing_key(left_key) if trailing_spaces else F.col(left_key)
    rk = trailing_key(right_key) if trailing_spaces else F.col(right_key)
    right = other.select(rk.alias("_join_key"), *cols)
    if max_broadcast_rows is not None:
        right = sized_lookup(right, max_broadcast_rows)
    joined = df.withColumn("_join_key", lk).join(right, "_join_key", "left")
    return joined.drop("_join_key")


def enrich_many(
    df: DataFrame,
    left_key: str,
    lookups: Sequence[tuple[DataFrame, str, Sequence[str]]],
    trailing_spaces: bool = True,
    max_broadcast_rows: int | None = BROADCAST_ROWS,
) -> DataFrame:
    """Several left joins on the same left key, computed once.

    Every lookup joins on one shared key column, so when the joins stay
    shuffle joins the left side is partitioned once and each later join
    reuses that partitioning instead of shuffling the left rows again.
    """
    lk = trailing_key(left_key) if trailing_spaces else F.col(left_key)
    out = df.withColumn("_join_key", lk)
    for other, right_key, cols in lookups:
        rk = trailing_key(right_key) if trailing_spaces else F.col(right_key)
        right = other.select(rk.alias("_join_key"), *cols)
        if max_broadcast_rows is not None:
            right = sized_lookup(right, max_broadcast_rows)
        out = out.join(right, "_join_key", "left")
    return out.drop("_join_key")


def lookup_keys(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    surrogate: str,
    trailing_spaces: bool = False,
    max_broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Swap a natural key for the dimension's surrogate; orphans get NULL.

    Only the two join columns of the dimension are read, and that narrow
    projection is broadcast when its row count is under the bound. Above it
    each task hashes its part of the projection, so that the far more and
    wider fact rows pass through without being sorted in memory.
    """
    narrow = dim.select(dim_key, surrogate)
    lookup = broadcast_if_small(narrow, max_broadcast_rows)
    if lookup is narrow:
        lookup = narrow.hint("shuffle_hash")
    return enrich(fact, lookup, fact_key, dim_key, [surrogate], trailing_spaces=trailing_spaces)


def flag_missing(
    df: DataFrame,
    keys: DataFrame,
    left_key: str,
    right_key: str,
    flag: str,
    trailing_spaces: bool = False,
    max_broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Add boolean ``flag``: true when ``left_key`` matches no ``right_key``.

    A NULL key never matches. Right keys are deduplicated first, so the
    join cannot multiply rows. If they are too many to broadcast, the rows of
    ``df`` stay where they are all the same: only their different keys are
    shuffled to find the missing ones, which are few as a rule.
    """
    rk = trailing_key(right_key) if trailing_spaces else F.col(right_key)
    lk = trailing_key(left_key) if trailing_spaces else F.col(left_key)
    right = keys.select(rk.alias("_join_key")).where(F.col("_join_key").isNotNull()).distinct()
    known = right.withColumn("_hit", F.lit(True))
    lookup, missing = broadcast_if_small(known, max_broadcast_rows), F.col("_hit").isNull()
    if lookup is known:
        used = df.select(lk.alias("_join_key")).where(F.col("_join_key").isNotNull()).distinct()
        unknown = materialize(used.join(right, "_join_key", "left_anti").withColumn("_hit", F.lit(False)))
        lookup, missing = broadcast_if_small(unknown, max_broadcast_rows), F.col("_hit").isNotNull() | F.col("_join_key").isNull()
    joined = df.withColumn("_join_key", lk).join(lookup, "_join_key", "left")
    return joined.withColumn(flag, missing).drop("_join_key", "_hit")


def match_keys(df: DataFrame, keys: DataFrame, cols: Sequence[str], how: str, max_broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``df`` to ``keys`` on the columns ``cols`` that both have with equal types; NULL equals NULL.

    ``how`` is ``left_semi``, ``left_anti`` or ``inner``, which adds the other
    columns of ``keys``. Made for a few keys among many rows: if the keys are
    too many to broadcast, a bit filter of bounded size is broadcast in their
    place, and only the rows that pass it are shuffled. The others have none
    of the keys for certain.
    """
    right = keys.select(*(F.col(c).alias(f"_{c}") for c in cols), *(c for c in keys.columns if c not in cols))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cols))
    lookup = broadcast_if_small(right, max_broadcast_rows)
    if lookup is not right:
        return df.join(lookup, same, how).drop(*(f"_{c}" for c in cols))
    code = F.xxhash64(*cols)
    word, bit = F.shiftrightunsigned(code, 6).bitwiseAND(F.lit(FILTER_WORDS - 1)), F.pmod(code, F.lit(64)).cast("int")
    # A shift by a column needs the SQL function, as the Python one takes numbers only.
    flag = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bits = F.broadcast(keys.groupBy(word.alias("_word")).agg(F.bit_or(flag).alias("_bits")))
    marked = df.withColumn("_word", word).withColumn("_flag", flag).join(bits, "_word", "left")
    passes = F.coalesce(F.col("_bits").bitwiseAND(F.col("_flag")) != 0, F.lit(False))
    found = marked.where(passes).select(*df.columns).join(right, same, how).drop(*(f"_{c}" for c in cols))
    return found.unionByName(marked.where(~passes).select(*df.columns)) if how == "left_anti" else found


def prefer_source(primary, fallback, unknown: str = "n/a"):
    """The primary value unless it is NULL or ``unknown``; then the fallback;
    then ``unknown``."""
    p = F.col(primary) if isinstance(primary, str) else primary
    f = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.coalesce(F.nullif(p, F.lit(unknown)), f, F.lit(unknown))


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Rows whose validity end is open (NULL): the current version of each key."""
    return df.where(F.col(end).isNull())
