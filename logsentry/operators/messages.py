"""Log-topic messages in Kafka's columns: parsing, quarantine and redeliveries.

A message row is ``topic, kafka_partition, kafka_offset, msg_key, value,
msg_time``. Values are JSON objects as text; some are null, empty, truncated
or plain text, and a message can be delivered twice with the same topic,
partition and offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.functions import json as jf
from logsentry.functions.periods import MICROS_PER_SECOND, text_time_micros
from logsentry.schemas import COORDINATE_FIELDS, LOGIN_FIELDS, MESSAGE_COLUMNS

PARSED = "_parsed"


def of_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(F.col("topic") == F.lit(topic))


def with_parsed(messages: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``_parsed``: the named top-level fields as text, null if the value is not an object.

    A generated column is computed once, while Spark would copy a plain expression
    into each filter and field that uses it.
    """
    return messages.select("*", F.explode(F.array(jf.parse_object(F.col("value"), fields))).alias(PARSED))


def parsed_objects(messages: DataFrame, fields: list[str]) -> DataFrame:
    """Messages whose value is a JSON object, with ``_parsed`` added."""
    return with_parsed(messages, fields).where(F.col(PARSED).isNotNull())


def parse_logins(messages: DataFrame, keep: list[str] | None = None,
                 flag_col: str | None = None) -> DataFrame:
    """Read each logon message into the logon fields with a corrupt-record column.

    For a JSON object the fields come from its top level: coordinates as
    doubles, everything else as text with numbers in their decimal text.
    Missing fields are null and other fields are ignored. For anything else the
    fields are null and ``_corrupt_record`` holds the raw value. ``keep``
    names message columns to carry along (default: partition and offset).
    ``flag_col`` adds a boolean column, true when the value was a JSON
    object; a null value is not one although its ``_corrupt_record`` is null.
    """
    parsed = with_parsed(messages, LOGIN_FIELDS)
    ok = F.col(PARSED).isNotNull()
    cols = []
    for name in LOGIN_FIELDS:
        field = F.col(PARSED)[name]
        if name in COORDINATE_FIELDS:
            field = field.try_cast("double")
        cols.append(field.alias(name))
    corrupt = F.when(~ok, F.col("value")).alias(jf.CORRUPT)
    keep = keep if keep is not None else ["kafka_partition", "kafka_offset"]
    flag = [ok.alias(flag_col)] if flag_col else []
    return parsed.select(*keep, *cols, corrupt, *flag)


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is null, empty, not JSON, or JSON but not an object."""
    return messages.where(jf.parse_object(F.col("value"), []).isNull()).select(*MESSAGE_COLUMNS)


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """Each (topic, kafka_partition, kafka_offset) once.

    Copies of one message are equal in every column, so any copy may stay.
    """
    return messages.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])


def counts_by_topic(messages: DataFrame) -> DataFrame:
    """Per topic: all rows, distinct (partition, offset) pairs and bad values."""
    bad = jf.parse_object(F.col("value"), []).isNull()
    per_message = (messages
                   .groupBy("topic", "kafka_partition", "kafka_offset")
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.count(F.when(bad, F.lit(1))).alias("bad_copies")))
    return (per_message.groupBy("topic")
            .agg(F.sum("copies").alias("messages"),
                 F.count(F.lit(1)).alias("distinct_messages"),
                 F.sum("bad_copies").alias("bad_messages")))


# The top-level field holding the event time, per topic; other topics use "time".
EVENT_TIME_FIELD = {"windowslogin": "collecttime", "netstdsonline": "attack_time"}
DEFAULT_EVENT_TIME_FIELD = "time"


def lateness_by_topic(messages: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per topic: how far broker time lags behind the event time inside messages.

    The event time is read as UTC 'yyyy-MM-dd HH:mm:ss'. ``late`` counts rows
    whose broker time is more than ``late_after_seconds`` after it and
    ``max_delay_seconds`` is the largest lag in whole seconds, rounded down.
    """
    fields = sorted(set(EVENT_TIME_FIELD.values()) | {DEFAULT_EVENT_TIME_FIELD})
    parsed = with_parsed(messages, fields)
    field = F.col(PARSED)[DEFAULT_EVENT_TIME_FIELD]
    for topic, name in EVENT_TIME_FIELD.items():
        field = F.when(F.col("topic") == F.lit(topic), F.col(PARSED)[name]).otherwise(field)
    event_micros = text_time_micros(field)
    delay_micros = F.unix_micros(F.col("msg_time")) - event_micros
    return (parsed.withColumn("_delay", delay_micros)
            .groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count("_delay").alias("with_event_time"),
                 F.count(F.when(F.col("_delay") > F.lit(late_after_seconds * MICROS_PER_SECOND),
                                F.lit(1))).alias("late"),
                 F.floor(F.max("_delay") / F.lit(MICROS_PER_SECOND)).cast("bigint")
                 .alias("max_delay_seconds")))


# JSON value kinds as reported by the schema of a parsed variant value.
def _json_kind(schema: Column) -> Column:
    return (F.when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == F.lit("STRING"), F.lit("string"))
            .when(schema == F.lit("BOOLEAN"), F.lit("boolean"))
            .when(schema == F.lit("VOID"), F.lit("null"))
            .otherwise(F.lit("number")))


def field_profile(messages: DataFrame) -> DataFrame:
    """Per topic and top-level key: rows carrying the key and the JSON kinds seen.

    The value is parsed once as a variant and its top-level fields exploded;
    each field's kind comes from its variant schema. Values that are not
    JSON objects have no fields and drop out. Kinds per key
    are few (at most six), so collecting them per group stays small.
    """
    fields = messages.select("topic", F.explode(jf.object_entries(F.col("value"))).alias("_field"))
    kinds = fields.select("topic", F.col("_field.key").alias("field"),
                          _json_kind(F.schema_of_variant(F.col("_field.value"))).alias("_kind"))
    return (kinds.groupBy("topic", "field")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sort_array(F.collect_set("_kind")).alias("typed_as")))
