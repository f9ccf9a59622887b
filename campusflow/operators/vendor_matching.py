"""Vendors that are in the master twice, and one-time payees who are in it already."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.operators.common import money_sum
from campusflow.operators.graph import components

#: Names match if at most this share of the longer one's characters differs, in percent.
NAME_DISTANCE = 15


def registered_vendors(parties: DataFrame) -> DataFrame:
    """Parties with at least one vendor profile."""
    return parties.where(F.size("vendor_profiles") > 0)


def _folded(text: Column) -> Column:
    """Lower case without spaces at the ends; null if nothing is left."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def duplicate_vendors(parties: DataFrame) -> DataFrame:
    """Vendors that share a tax ID, or a name and a city, in groups to merge.

    Every vendor is linked to the smallest key among those that share a value
    with it, never to all of them, so a value of many vendors costs one link
    each.  Links carry over from vendor to vendor.
    """
    vendors = registered_vendors(parties)
    by_tax = vendors.select("party_key", _folded(F.col("tax_id")).alias("value"), F.lit(None).cast("string").alias("city"))
    by_tax = by_tax.where(F.col("value").isNotNull())
    cities = F.array_distinct(F.transform("vendor_profiles", lambda profile: _folded(profile["city"])))
    by_name = vendors.select("party_key", _folded(F.col("short_name")).alias("value"), F.explode(cities).alias("city"))
    by_name = by_name.where(F.col("value").isNotNull() & F.col("city").isNotNull())
    shared = by_tax.unionByName(by_name)
    first = shared.groupBy("value", "city").agg(F.min("party_key").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = shared.join(first, shared["value"].eqNullSafe(first["value"]) & shared["city"].eqNullSafe(first["city"]))
    groups = components(links.select(F.col("party_key").alias("a"), "b"))
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("vendors"))
    return groups.join(sizes, "root").select(F.col("node").alias("party_key"), F.col("root").alias("group_key"), "vendors")


def comparable_name(name: Column) -> Column:
    """Lower case with one space for whatever isn't a letter or digit; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", " ")), F.lit(""))


def _allowed(longer: Column, percent: int) -> Column:
    """Most edits that two names may differ by, given the longer one's length."""
    return F.floor(longer * percent / 100).cast("int")


def _piece(length: Column, edits: Column, i: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of the ``i``-th of ``edits + 1`` nearly equal pieces of a name."""
    short, longer_ones = F.floor(length / (edits + 1)), length % (edits + 1)
    # The last pieces are one longer where the length doesn't divide evenly.
    extra = F.greatest(i - (edits + 1 - longer_ones), F.lit(0))
    return (i * short + extra).cast("int"), (short + (i >= edits + 1 - longer_ones).cast("int")).cast("int")


def similar_names(left: DataFrame, right: DataFrame, percent: int = NAME_DISTANCE) -> DataFrame:
    """(left_name, right_name, distance) of all names within ``percent`` % edits of each other.

    Two names that differ by at most ``k`` edits share a piece if one is cut
    into ``k + 1``, at nearly the same place.  So right names are filed under
    their pieces and left names look up the parts that could match them.
    Pieces are told apart by the name's length and by ``k``, which keeps what
    names commonly share, such as "company", from gathering all of them.
    """
    length = F.length("name")
    # A partner can be longer than a name by at most its own share of edits.
    most = F.floor(length * 100 / (100 - percent)).cast("int")
    filed = right.select(F.col("name").alias("right_name"), length.alias("size"), F.explode(
        F.array_distinct(F.transform(F.sequence(length, most), lambda longer: _allowed(longer, percent)))
    ).alias("edits"))
    filed = filed.select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("i"))
    start, width = _piece(F.col("size"), F.col("edits"), F.col("i"))
    filed = filed.select("right_name", "size", "edits", "i", F.substring("right_name", start + 1, width).alias("piece"))

    least = F.ceil(length * (100 - percent) / 100).cast("int")
    sought = left.select(F.col("name").alias("left_name"), length.alias("_own"), F.explode(F.sequence(least, most)).alias("size"))
    sought = sought.withColumn("edits", _allowed(F.greatest("_own", "size"), percent))
    sought = sought.where(F.abs(F.col("_own") - F.col("size")) <= F.col("edits"))
    sought = sought.select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("i"))
    start, width = _piece(F.col("size"), F.col("edits"), F.col("i"))
    # Edits before the piece shift it, those after it must still make up for the lengths.
    longer, after = F.col("_own") - F.col("size"), F.col("edits") - F.col("i")
    lowest = F.greatest(start - F.col("i"), start + longer - after, F.lit(0))
    highest = F.least(start + F.col("i"), start + longer + after, F.col("_own") - width)
    sought = sought.select("left_name", "size", "edits", "i", width.alias("_width"), lowest.alias("_lo"), highest.alias("_hi"))
    sought = sought.where("_lo <= _hi").withColumn("_at", F.explode(F.sequence("_lo", "_hi")))
    sought = sought.select("left_name", "size", "edits", "i", F.substring("left_name", F.col("_at") + 1, F.col("_width")).alias("piece"))

    met = sought.distinct().join(filed, ["size", "edits", "i", "piece"])
    distance = F.levenshtein("left_name", "right_name")
    close = met.select("left_name", "right_name", "edits", distance.alias("distance")).where("distance <= edits")
    return close.select("left_name", "right_name", "distance").distinct()


def payee_vendor_matches(payments: DataFrame, parties: DataFrame, percent: int = NAME_DISTANCE) -> DataFrame:
    """One-time payees with the registered vendors whose names are almost theirs.

    Names are compared once each, however many payments or vendors carry them.
    """
    name = comparable_name(F.col("one_time_name"))
    payees = payments.where(F.col("party_key").isNull()).groupBy(name.alias("name"))
    payees = payees.agg(F.count(F.lit(1)).alias("payments"), money_sum("net_amt").alias("amount")).where("name is not null")
    vendors = registered_vendors(parties).groupBy(comparable_name(F.col("short_name")).alias("name"))
    vendors = vendors.agg(F.count(F.lit(1)).alias("vendors"), F.min("party_key").alias("vendor_key")).where("name is not null")
    found = similar_names(payees.select("name"), vendors.select("name"), percent)
    found = found.join(vendors.withColumnRenamed("name", "right_name"), "right_name").groupBy(F.col("left_name").alias("name"))
    found = found.agg(F.sum("vendors").alias("matches"), F.min(F.struct("distance", "vendor_key")).alias("nearest"))
    return payees.join(found, "name", "left").select(
        F.col("name").alias("payee"),
        "payments",
        "amount",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.col("nearest.vendor_key").alias("vendor_key"),
        F.col("nearest.distance").alias("distance"),
    )
