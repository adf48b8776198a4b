"""Documents as lines, tokens and word counts.

Lines are the pieces between '\\n', '\\r' or '\\r\\n'; a final line end starts
no new line. Splitting a line on a separator follows the JVM's
``String.split``: leading and inner empty pieces are kept, trailing ones
dropped. Whole texts are processed; a document of any length is exploded
inside the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsentry.functions.text import split_keep_leading, split_lines


def lines(documents: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, line_no, line``: one row per line, numbered from 1."""
    exploded = documents.select(id_col, F.posexplode(split_lines(F.col(text_col)))
                                .alias("_pos", "line"))
    return exploded.select(id_col, (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def tokens(line_rows: DataFrame, separator: str) -> DataFrame:
    """``doc_id, line_no, token_no, token``: one row per token of every line."""
    exploded = line_rows.select("doc_id", "line_no",
                                F.posexplode(split_keep_leading(F.col("line"), separator))
                                .alias("_pos", "token"))
    return exploded.select("doc_id", "line_no", (F.col("_pos") + 1).cast("int").alias("token_no"),
                           "token")


def word_counts(text_lines: DataFrame, line_col: str = "line", separator: str = " ") -> DataFrame:
    """Occurrences of every word, exact text, the empty word included.

    Each task counts its own words before the shuffle, so a very common word
    costs one partial row per task.
    """
    words = text_lines.select(F.explode(split_keep_leading(F.col(line_col), separator))
                              .alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
