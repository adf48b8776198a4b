"""Pseudonyms for IPv4 addresses that keep networks together.

Two pseudonyms share exactly as many leading bits as their addresses do. Whether a bit is
flipped depends on a secret key and on the bits before it: one SHA-256 digest of the key and
the bytes before a byte has a bit for every possible beginning of that byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.operators.joins import lookup
from logsentry.operators.networks import address_number


def _hidden_byte(byte: Column, digest: Column) -> Column:
    """``byte`` with each bit flipped as the digest says for the bits before it."""
    def step(state: Column, place: Column) -> Column:
        bit = F.call_function("shiftright", byte, place).bitwiseAND(F.lit(1))
        # Beginnings of a byte are numbered 1, 2-3, 4-7, ... Four of them share a hexadecimal digit.
        digit = F.instr(F.lit("0123456789abcdef"), F.substring(digest, (state["at"] / 4).cast("int") + 1, F.lit(1))) - 1
        flip = F.call_function("shiftright", digit, state["at"] % 4).bitwiseAND(F.lit(1))
        return F.struct((state["at"] * 2 + bit).alias("at"), (state["out"] * 2 + bit.bitwiseXOR(flip)).alias("out"))

    start = F.struct(F.lit(1).alias("at"), F.lit(0).alias("out"))
    return F.aggregate(F.sequence(F.lit(7), F.lit(0)), start, step, lambda state: state["out"])


def pseudonym(address: Column, key: str) -> Column:
    """The pseudonym of an address under a secret key; null for any text that is no address."""
    parts = [F.get(F.split(address, r"\."), F.lit(i)) for i in range(4)]
    hidden = [_hidden_byte(parts[i].cast("int"), F.sha2(F.concat_ws(".", F.lit(key), F.lit(str(i)), *parts[:i]), 256)).cast("string")
              for i in range(4)]
    return F.when(address_number(address).isNotNull(), F.concat_ws(".", *hidden))


def hide_addresses(rows: DataFrame, columns: list[str], key: str) -> DataFrame:
    """``rows`` with the addresses of ``columns`` replaced. Each distinct address is worked out once."""
    known = rows.select(F.explode(F.array(*columns)).alias("_address")).where("_address is not null").distinct() \
        .select("_address", pseudonym(F.col("_address"), key).alias("_hidden"))
    out = rows
    for column in columns:
        out = lookup(out, known, {column: "_address"}, "left").withColumn(column, F.col("_hidden")).drop("_address", "_hidden")
    return out
