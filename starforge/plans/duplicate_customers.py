"""People registered several times under different customer ids.

Two records are taken for one person when they have the same birth date and
names at most two edits apart. Comparing all customers of a birth date would
fail where many share a stand-in date, so candidates meet on keys instead:

- Names two edits apart have a text in common that each gives by losing at
  most two characters. Names of up to ``SHORT`` characters are stored under
  all such texts.
- Longer names, which would have too many, are stored under three pieces of
  ``PIECE`` characters. Two edits leave one piece whole, and move it by at most
  two places in the other name.

Records with the same date and name are one candidate, whatever their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.components import connected_components
from starforge.plans.gold import Warehouse
from starforge.session import materialize

EDITS = 2
SHORT = 40
PIECE = 12


def _without_one(text):
    """All texts that ``text`` gives by losing one character."""
    places = F.sequence(F.lit(1), F.length(text))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _pieces(name, shifts: range):
    """Numbered pieces of a long name, each also taken from the places around it that ``shifts`` lists."""
    starts = [(piece, 1 + piece * PIECE + shift) for piece in range(EDITS + 1) for shift in shifts]
    return F.array(*(F.concat(F.lit(f"{piece}:"), F.substring(name, F.lit(start), F.lit(PIECE))) for piece, start in starts if start > 0))


def similar_people(people: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``representative`` whose birthdate is equal and whose names are at most two edits apart.

    ``people`` has one row (birthdate, name, representative, person) per birth date and name; ``person`` numbers them.
    A person has many keys, so only a number stands for the person beside each
    key; names and dates are looked up again for the pairs that met.
    """
    name = F.col("name")
    once = _without_one(name)
    texts = F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, _without_one))))

    def keyed(rows: DataFrame, texts) -> DataFrame:
        return rows.select("birthdate", "person", F.explode(texts).alias("text")).select(F.xxhash64("birthdate", "text").alias("key"), "person")

    def met(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.withColumnRenamed("person", "p").join(right.withColumnRenamed("person", "q"), "key").where("p < q").drop("key")

    # Lengths differ by two at most, so both names of a pair are short or both are long.
    short = keyed(people.where(F.length(name) <= SHORT), texts)
    long = people.where(F.length(name) > SHORT - EDITS)
    pieces = (keyed(long, _pieces(name, shifts)) for shifts in (range(1), range(-EDITS, EDITS + 1)))
    pairs = met(short, short).unionByName(met(*pieces)).distinct()
    for side, number in (("l", "p"), ("r", "q")):
        pairs = pairs.join(people.select(F.col("person").alias(number), F.struct("birthdate", "name", "representative").alias(side)), number)
    similar = (F.col("l.birthdate") == F.col("r.birthdate")) & (F.levenshtein("l.name", "r.name", EDITS) >= 0)
    return pairs.where(similar).select(F.col("l.representative").alias("a"), F.col("r.representative").alias("b")).distinct()


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """(customer_id, group_id, group_size) of every customer that seems to be registered under another id too.

    Links chain, so a group holds all customers that can be reached from one
    another; ``group_id`` is its smallest id. Letter case and outer spaces of
    names do not matter. Rows without a birth date, or without a first or last
    name, link to nothing.
    """
    first, last = (F.lower(F.trim(c)) for c in ("first_name", "last_name"))
    usable = F.col("birthdate").isNotNull() & (first != "") & (last != "")
    named = materialize(customers.where(usable).select("customer_id", "birthdate", F.concat_ws(" ", first, last).alias("name")))
    people = materialize(
        named.groupBy("birthdate", "name").agg(F.min("customer_id").alias("representative")).withColumn("person", F.monotonically_increasing_id())
    )
    namesakes = named.join(people, ["birthdate", "name"]).select(F.col("customer_id").alias("a"), F.col("representative").alias("b"))
    groups = materialize(connected_components(namesakes.unionByName(similar_people(people))))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size")


def duplicate_customers_query(spark, source_dir: str) -> DataFrame:
    """Customers of ``source_dir`` that seem to be registered more than once."""
    return duplicate_customers(Warehouse(spark, source_dir).customer_rows)
