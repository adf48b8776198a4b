"""Set operations with the semantics the jobs need where Spark's own differ.

Union (``unionByName``) and distinct intersection (``intersect``) are Spark
calls used as they are. Subtraction here drops every left row whose values
occur anywhere on the right, nulls matching nulls, while the surviving rows
keep their duplicates; ``DataFrame.subtract`` would also deduplicate them and
``exceptAll`` would remove only as many copies as the right side holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logsentry.operators.joins import lookup


def subtract_values(left: DataFrame, right: DataFrame, left_cols: list[str] | None = None,
                    right_cols: list[str] | None = None) -> DataFrame:
    """Rows of ``left`` whose values match no row of ``right``; duplicates of survivors stay.

    The right side is reduced to its distinct values; the anti join compares with
    null-safe equality.
    """
    left_cols = left_cols or left.columns
    right_cols = right_cols or left_cols
    keys = right.select(*[right[c].alias(f"_r{i}") for i, c in enumerate(right_cols)]).distinct()
    return lookup(left, keys, {c: f"_r{i}" for i, c in enumerate(left_cols)}, "left_anti", null_safe=True)
