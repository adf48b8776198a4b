"""Line splitting, separator splitting and search tokens as column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_END = r"\r\n|\r|\n"


def split_lines(text: Column) -> Column:
    """The lines of a text as an array.

    Lines are the pieces between '\\n', '\\r' or '\\r\\n'. A final line end
    starts no new line, and an empty text is one empty line.

    Line ends are first unified to '\\n' (only in texts that hold a '\\r'),
    one final '\\n' is cut off, and the text is split on the single character,
    which the JVM splits without a regular-expression scan.
    """
    unified = F.when(F.instr(text, "\r") > 0, F.regexp_replace(text, "\r\n?", "\n")) \
        .otherwise(text)
    body = F.when(unified.endswith("\n"), unified.substr(F.lit(1), F.length(unified) - 1)) \
        .otherwise(unified)
    return F.split(body, "\n", -1)


def split_keep_leading(line: Column, separator: str) -> Column:
    """Split ``line`` on a literal separator the way the JVM's ``String.split`` does.

    Leading and inner empty pieces are kept and trailing empty pieces are
    dropped, so 'a,,b,,' gives ['a', '', 'b']. An empty line gives one empty
    piece and a line of only separators gives none.
    """
    sep = re.escape(separator)
    if len(separator) == 1:
        stripped = F.rtrim(line, F.lit(separator))
    else:
        stripped = F.regexp_replace(line, f"(?:{sep})+\\z", "")
    only_separators = (line != F.lit("")) & (stripped == F.lit(""))
    return F.when(only_separators, F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, sep, -1))


def search_terms(text: Column) -> Column:
    """Search tokens of a text in order, repeats kept.

    The text is lower-cased (Unicode) and split on every character that is
    not a Unicode letter or digit; empty pieces are dropped. A null text has
    no tokens.
    """
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{Nd}]+", -1)
    return F.filter(pieces, lambda t: t != F.lit(""))


def search_tokens(text: Column) -> Column:
    """The distinct :func:`search_terms` of a text."""
    return F.array_distinct(search_terms(text))
