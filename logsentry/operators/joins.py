"""Joins of large tables with lookup tables, safe against values that most rows share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def lookup(rows: DataFrame, table: DataFrame, on: dict[str, str], how: str = "inner",
           null_safe: bool = False, salts: int = 8) -> DataFrame:
    """Join ``rows`` with ``table`` where the columns of ``on`` (rows' name: table's name) are equal.

    Spark broadcasts the table if it knows it to be small. Otherwise both sides are
    shuffled, and one value may hold a large part of all rows. So each row also draws
    one of ``salts`` numbers by its content, and the table is repeated for each number.
    This spreads the value over as many tasks, and as the table is then always shuffled
    anew, Spark can split what is still too large.
    """
    plain = [f.name for f in rows.schema if f.dataType.typeName() not in ("map", "variant")]
    salted = rows.withColumn(SALT, F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in plain)), F.lit(salts)).cast("int"))
    repeated = table.select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias(f"{SALT}_of"))
    same = reduce(lambda a, b: a & b, [
        salted[a].eqNullSafe(repeated[b]) if null_safe else salted[a] == repeated[b] for a, b in on.items()])
    return salted.join(repeated, same & (salted[SALT] == repeated[f"{SALT}_of"]), how).drop(SALT, f"{SALT}_of")
