"""Customers recorded several times under different spellings, grouped as one party."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.components import components

#: Edits between two spellings, and characters from which on any are allowed.
EDITS, LONG = 2, 8


def match_name(name: Column) -> Column:
    """The letters and digits of a name, in lower case."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def _signs(names: DataFrame, size: int) -> DataFrame:
    """The rarest character sequences of each name; names within EDITS edits share one of them.

    An edit changes at most ``size`` of a name's sequences of that length. Of two names that
    are near each other, each therefore lacks at most EDITS * size of the other's, and the
    EDITS * size + 1 rarest of both must overlap. Rare sequences keep common words such as
    "trading" from bringing unrelated names together. Repeats within a name are numbered.
    """
    pieces = F.transform(F.sequence(F.lit(1), F.length("match") - size + 1), lambda i: F.substring("match", i, F.lit(size)))
    names = names.withColumn("pieces", pieces)
    repeat = lambda x, i: F.size(F.filter(F.slice("pieces", F.lit(1), i + 1), lambda y: y == x)).cast("string")
    signs = names.select("node", F.explode(F.transform("pieces", lambda x, i: F.concat(x, repeat(x, i)))).alias("sign"))
    rarity = signs.groupBy("sign").agg(F.count("*").alias("names"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("names", "sign"))
    return signs.join(rarity, "sign").withColumn("place", place).where(F.col("place") <= EDITS * size + 1).select("node", "sign")


def near_names(names: DataFrame) -> DataFrame:
    """Links (a, b) between names of one city and country that are at most EDITS edits apart.

    names: node, match, city, country; each (match, city, country) once.
    """
    columns = ["node", "match", "city", "country"]
    links = None
    # Sequences of two characters work for the shortest names, longer sequences are rarer; lengths overlap by EDITS.
    for size, shortest, longest in ((2, LONG, 9 + EDITS), (3, 10, None)):
        length = F.length("match")
        part = names.where((length >= shortest) & (length <= longest if longest else F.lit(True)))
        keyed = part.select(columns).join(_signs(part, size), "node")
        a, b = (keyed.select([F.col(c).alias(f"{side}_{c}") for c in (*columns, "sign")]) for side in "ab")
        same = [F.col(f"a_{c}") == F.col(f"b_{c}") for c in ("sign", "city", "country")]
        near = F.levenshtein("a_match", "b_match", EDITS) >= 0
        pairs = a.join(b, [*same, F.col("a_node") < F.col("b_node"), near]).select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
        links = pairs if links is None else links.union(pairs)
    return links.distinct()


def spelling_groups(customers: DataFrame) -> DataFrame:
    """Each customer with its party, the smallest customer_id reached over matching spellings.

    Customers match if city and country are equal but for case and their names' letters
    and digits differ by at most two edits; names under eight characters must be equal.
    A customer without name, city or country is a party of its own.
    """
    rows = customers.select(
        "customer_id", "customer_name", match_name(F.col("customer_name")).alias("match"), *[F.lower(f"customer_{c}").alias(c) for c in ("city", "country")]
    )
    spelled = F.col("match").isNotNull() & (F.col("match") != "") & F.col("city").isNotNull() & F.col("country").isNotNull()
    names = rows.where(spelled).groupBy("match", "city", "country").agg(F.min("customer_id").alias("node"), F.count("*").alias("held"))
    groups = components(near_names(names), "a", "b")
    parties = names.join(groups, names["node"] == groups["node"], "left").select(
        "match", "city", "country", "held", F.coalesce("component", names["node"]).alias("party_id")
    )
    sizes = parties.groupBy("party_id").agg(F.sum("held").alias("party_size"))
    found = rows.join(parties.drop("held").join(sizes, "party_id"), ["match", "city", "country"], "left")
    return found.select(
        "customer_id", "customer_name", F.coalesce("party_id", "customer_id").alias("party_id"), F.coalesce("party_size", F.lit(1)).cast("bigint").alias("party_size")
    )
