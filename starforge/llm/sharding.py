"""Deal documents into shards that all have the corpus's mixture of sources.

Within each source the rows get a random order from a seeded hash. A row's
place in its source, as a fraction of the source's size, says where in the
interleaved corpus it belongs; ordering all rows by that fraction mixes the
sources in proportion, and equal cuts of that order are the shards. Only
built-in functions run, and no source is ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.ranks import bucket_count, number_rows

SHARDS = 8
SEED = 17

# The corpus position at which a shard begins, in 64 bits.
_FIRST_SLOT = "(CAST(shard AS BIGINT) * {total}L + {more}L) div {shards}L"


def interleave(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document.

    ``size`` is the UTF-8 length of the text plus 1 for its end mark. Shards
    differ by at most one row, and ``slot`` numbers a shard's rows from 0. A
    NULL text has no bytes and checksum 0; rows without a source form a
    source of their own; repeated rows are dealt one by one; no rows give no
    rows; other columns are ignored.
    """
    body = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = documents.select(
        F.col("doc_id"),
        (F.octet_length(body).cast("long") + 1).alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("shuffle"),
    )
    total = documents.count()
    buckets = bucket_count(total)
    ranked = number_rows(rows, "rank", ["stratum"], F.pmod("shuffle", F.lit(buckets)), ["shuffle", "doc_id", "text_crc32"])
    sizes = documents.groupBy(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum")
    ).agg(F.count(F.lit(1)).alias("stratum_rows"))
    placed = ranked.join(sizes, "stratum").withColumn("fraction", (F.col("rank") + 0.5) / F.col("stratum_rows"))
    mixed = number_rows(
        placed.withColumn("corpus", F.lit(0)),
        "position",
        ["corpus"],
        F.floor(F.col("fraction") * buckets),
        ["fraction", "shuffle", "doc_id", "text_crc32"],
    )
    return mixed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.expr(f"position * {shards}L div {max(total, 1)}L").alias("shard"),
        "position",
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.col("shard").cast("int").alias("shard"),
        F.expr(f"position - {_FIRST_SLOT.format(total=total, shards=shards, more=shards - 1)}").cast("long").alias("slot"),
    )


def shard_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; the law kept is that shards hold equally many rows."""
    dealt = interleave(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
