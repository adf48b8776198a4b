"""Chat transcripts as training text, with a loss mask over the assistant's words.

A turn reads ``<turn ROLE>``, its text and ``</turn>``, each on lines of their own.
Adjacent turns of one role share a frame, parted by ``<part>``. Where a text holds
one of these marks itself, a backslash goes before it and its backslashes, so that
every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_MARKS = r"(\\*(?:<turn |<part>|</turn>))"
_PART, _END = "\n<part>\n", "\n</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARKS, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + _MARKS, "$1")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) from rows of conv_id, turn, role and text.

    ``loss_spans`` lists begin (from 1) and length, in code points, of each text of
    ``learned_role`` inside ``formatted``. Turns are sorted by number, then role and
    text; repeated rows stay. A null role or text is empty; a null conv_id is a
    conversation of its own.
    """
    one = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    told = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))

    def framed(x: Column, i: Column) -> Column:
        role = x["role"]
        goes_on = (i > 0) & role.eqNullSafe(F.get("turns", i - 1)["role"])
        last = ~role.eqNullSafe(F.get("turns", i + 1)["role"])
        return F.struct(
            F.when(goes_on, F.lit(_PART)).otherwise(F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"))).alias("head"),
            escape(x["text"]).alias("body"),
            F.when(last, F.lit(_END)).otherwise(F.lit("")).alias("tail"),
            (role == learned_role).alias("learned"))

    pieces = told.select("conv_id", F.transform("turns", framed).alias("pieces"))
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<begin:int,length:int>>").alias("spans"))

    def walk(state: Column, x: Column) -> Column:
        begin, length = state["at"] + F.length(x["head"]), F.length(x["body"])
        span = F.array(F.struct(begin.alias("begin"), length.alias("length")))
        return F.struct((begin + length + F.length(x["tail"])).alias("at"),
                        F.when(x["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda x: F.concat(x["head"], x["body"], x["tail"])), "").alias("formatted"),
        F.aggregate("pieces", start, walk, lambda state: state["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they went in."""
    frames = F.filter(F.split(formatted, _END), lambda x: x != "")

    def texts(frame: Column) -> Column:
        role = F.url_decode(F.regexp_extract(frame, r"^<turn ([^>]*)>\n", 1))
        body = F.regexp_replace(frame, r"^<turn [^>]*>\n", "")
        return F.transform(F.split(body, _PART), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(frames, texts))


def format_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what reading ``formatted`` and its loss mask back gives, as counts and digests."""
    back = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["begin"], s["length"]))), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
