"""JSON message fields as columns.

Messages arrive as JSON text. Parsing reads every field as text, so a code
sent as the number 529 and one sent as the string "529" both read '529', and a
field whose type drifts never marks the whole record as corrupt. Numeric
fields are cast afterwards with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LAST = "_end_of_message"


def _one_object(value: Column, kind: T.DataType, is_last) -> Column:
    """``value`` as ``kind`` if it is exactly one JSON object, else null.

    Spark's reader stops at the end of the first value and ignores what follows.
    So the text is read as a list with a closing object after it: only if that
    comes second was the text one whole value.
    """
    listed = F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{_LAST}":"1"}}]')),
                         T.ArrayType(kind), _STRICT)
    # Bound to a lambda variable, so that the text is parsed once.
    whole = F.filter(F.array(listed), lambda x: (F.size(x) == 2) & F.coalesce(is_last(F.get(x, F.lit(1))), F.lit(False)))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def parse_object(value: Column, fields: list[str]) -> Column:
    """Parse ``value`` into a struct of the named top-level fields as text.

    The struct is null unless the value is one JSON object and nothing else: not for
    null, empty, truncated or plain text, an array, a bare scalar, or an object with
    anything but white space around it. Of a repeated key the last value counts.
    """
    kind = T.StructType([T.StructField(f, T.StringType()) for f in [*fields, _LAST]])
    return _one_object(value, kind, lambda x: x[_LAST].isNotNull())


def object_entries(value: Column) -> Column:
    """(key, value) of every top-level field, values as variants; null if not one object.

    A repeated key is listed once, with its last value.
    """
    fields = _one_object(value, T.MapType(T.StringType(), T.VariantType()),
                         lambda x: F.array_contains(F.map_keys(x), _LAST))
    return F.get(F.transform(F.array(fields), lambda m: F.filter(
        F.map_entries(m), lambda x, i: ~F.array_contains(
            F.slice(F.map_keys(m), i + 2, F.size(m)), x["key"]))), F.lit(0))
