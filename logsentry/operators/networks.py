"""Addresses in blocked networks, by the longest prefix that matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.operators.joins import lookup

_PART = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def address_number(text: Column) -> Column:
    """An IPv4 address as a number; null unless it is four numbers up to 255 without leading zeros."""
    parts = F.split(text, r"\.")
    number = sum((F.get(parts, F.lit(i)).cast("bigint") * (1 << (24 - 8 * i)) for i in range(4)), F.lit(0))
    return F.when(text.rlike(rf"^{_PART}(\.{_PART}){{3}}\z"), number)


def address_text(number: Column) -> Column:
    return F.concat_ws(".", *(F.shiftright(number, 24 - 8 * i).bitwiseAND(F.lit(255)).cast("string") for i in range(4)))


def _lowest(number: Column, prefix: Column) -> Column:
    """The lowest address of the network of ``prefix`` bits around an address."""
    size = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(32) - prefix)
    return number - F.pmod(number, size)


def narrowest_networks(rows: DataFrame, networks: DataFrame, ip_col: str) -> DataFrame:
    """The rows whose address lies in one of ``networks``, with the narrowest such ``network``.

    ``networks`` has an ``ip`` in the network and its ``prefix`` of 0 to 32 bits; rows with other
    values take no part, nor do texts that are no address. Each distinct address is cut to every
    prefix length in use, 33 at most, and matched by equality.
    """
    blocked = (networks.select(address_number(F.col("ip")).alias("number"), F.col("prefix").cast("int").alias("prefix"))
               .where(F.col("number").isNotNull() & F.col("prefix").between(0, 32))
               .select("prefix", _lowest(F.col("number"), F.col("prefix")).alias("lowest")).distinct())
    lengths = [r["prefix"] for r in blocked.select("prefix").distinct().collect()]
    addresses = rows.select(F.col(ip_col).alias("address"), address_number(F.col(ip_col)).alias("number")) \
        .where(F.col("number").isNotNull()).distinct()
    cut = addresses.select("address", "number", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("bits"))
    cut = cut.select("address", "bits", _lowest(F.col("number"), F.col("bits")).alias("start"))
    found = (lookup(cut, blocked, {"bits": "prefix", "start": "lowest"})
             .groupBy("address").agg(F.max(F.struct("prefix", "lowest")).alias("best"))
             .select("address", F.concat(address_text(F.col("best.lowest")), F.lit("/"), F.col("best.prefix")).alias("network")))
    return lookup(rows, found, {ip_col: "address"}).drop("address")
