"""Change-feed (CDC) operators: normalise, reduce to the last change per key,
and apply to a table as upserts and deletes.

Only each key's last valid change matters, so the feed is first reduced to
one row per key with ``max_by`` (partially aggregated before the shuffle),
and the table is rewritten with one anti-join and one union, never row by
row. The result depends on change ids, not on arrival order, which makes
re-applying a feed a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import match_keys
from starforge.session import materialize

VALID_OPS = ("I", "U", "D")
UPSERT_OPS = ("I", "U")


def normalized_op(col: str = "op") -> Column:
    """Operation code read space-trimmed and upper-cased."""
    return F.upper(F.trim(F.col(col)))


def distinct_changes(changes: DataFrame, change_id: str = "change_id") -> DataFrame:
    """One row per change id; rows sharing an id are redelivered copies."""
    return changes.dropDuplicates([change_id])


def split_valid(changes: DataFrame, op: str = "op") -> tuple[DataFrame, DataFrame]:
    """(changes with a known op, normalised; changes set aside)."""
    code = normalized_op(op)
    known = code.isin(*VALID_OPS)
    valid = changes.where(F.coalesce(known, F.lit(False))).withColumn(op, code)
    rejected = changes.where(~F.coalesce(known, F.lit(False)))
    return valid, rejected


def last_change_per_key(valid: DataFrame, keys: Sequence[str], change_id: str = "change_id") -> DataFrame:
    """The change with the highest id for each key (NULL keys equal NULL)."""
    others = [c for c in valid.columns if c not in keys]
    latest = valid.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(change_id)).alias("_last"))
    return latest.select(*keys, "_last.*")


def unapplied(latest: DataFrame, applied: DataFrame, keys: Sequence[str], change_id: str = "change_id") -> DataFrame:
    """The rows of ``latest`` that are newer than what ``applied`` says of their key.

    Both hold one row per key. A change that arrives after a later one of its
    key, deletes included, is left out, and so is one that was applied before.
    """
    seen = applied.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col(change_id).alias("_seen"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    newer = F.col("_seen").isNull() | (F.col(change_id) > F.col("_seen"))
    return latest.join(seen, same, "left").where(newer).select(*latest.columns)


def apply_changes(
    table: DataFrame,
    latest: DataFrame,
    keys: Sequence[str],
    upsert_rows: DataFrame,
    max_broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Remove every row whose key has a change, then add the upserted rows.

    ``latest`` holds one last change per key; ``upsert_rows`` are the new
    rows for its I/U changes, already shaped like ``table``.
    """
    kept = match_keys(table, latest.select(*keys).distinct(), keys, "left_anti", max_broadcast_rows)
    return kept.unionByName(upsert_rows.select(*table.columns))


def capture_changes(earlier: DataFrame, later: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What turns extract ``earlier`` into ``later``: column ``op``, then the columns of both.

    A key has changed if its rows, repeats counted, differ in any column; NULL
    equals NULL. All rows that ``later`` has for it are returned, with op 'I'
    if the key is new, else 'U'. A key that is gone gives one row with op 'D'
    and NULL outside its key. One aggregation over both extracts finds the
    changed keys; the extracts are then only filtered by them.
    """
    columns = earlier.columns
    sides = earlier.withColumn("_side", F.lit(1)).unionByName(later.withColumn("_side", F.lit(-1)))
    uneven = sides.groupBy(*columns).agg(F.sum("_side").alias("_balance")).where("_balance <> 0")
    changed = materialize(uneven.select(*keys).distinct())

    def holds(extract: DataFrame, name: str) -> DataFrame:
        return match_keys(extract.select(*keys), changed, keys, "left_semi").withColumn("_extract", F.lit(name))

    both = holds(earlier, "earlier").unionByName(holds(later, "later")).groupBy(*keys)
    there = both.agg(F.bool_or(F.col("_extract") == "earlier").alias("_was"), F.bool_or(F.col("_extract") == "later").alias("_is"))
    op = F.when(~F.col("_is"), "D").when(F.col("_was"), "U").otherwise("I")
    ops = materialize(there.select(*keys, op.alias("op")))
    kept = match_keys(later, ops.where("op <> 'D'"), keys, "inner").select("op", *columns)
    types = dict(zip(columns, (f.dataType for f in earlier.schema.fields)))
    gone = [F.col(c) if c in keys else F.lit(None).cast(types[c]).alias(c) for c in columns]
    return kept.unionByName(ops.where("op = 'D'").select("op", *gone))
