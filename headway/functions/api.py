"""Parsing of the transit API's JSON envelope.

Every answer has the shape ``{"result": [{"values": [{"key": K, "value": V}, ...]}, ...]}``
with string values. Records are key/value lists, so a key can repeat (the
last pair is current) or be missing (null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIR = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
RECORD = T.StructType([T.StructField("values", T.ArrayType(PAIR))])
ENVELOPE = T.StructType([T.StructField("result", T.ArrayType(RECORD))])


def parse_envelope(body: Column) -> Column:
    """The answer parsed with the declared envelope schema (``result`` null when unusable)."""
    return F.from_json(body, ENVELOPE)


def is_json(body: Column) -> Column:
    """Whether the whole body is one JSON value, with nothing after it."""
    # Between an opening bracket and a further element, anything but one value gives another length.
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2, F.lit(False))


def has_result_list(body: Column, envelope: Column) -> Column:
    """Whether ``result`` is an array, whatever its elements are."""
    return F.coalesce(envelope["result"].isNotNull(), F.lit(False)) \
        | F.coalesce(F.from_json(body, "result array<string>")["result"].isNotNull(), F.lit(False))


def is_usable(http_status: Column, body: Column, envelope: Column) -> Column:
    """An answer is usable when it is a 200 whose body is JSON with a ``result`` array."""
    return (http_status == 200) & is_json(body) & has_result_list(body, envelope)


def unusable_reason(http_status: Column, body: Column) -> Column:
    """Why an unusable answer was rejected: ``status``, ``not_json`` or ``no_result_list``."""
    return (
        F.when(http_status != 200, F.lit("status"))
        .when(~is_json(body), F.lit("not_json"))
        .otherwise(F.lit("no_result_list"))
    )


def record_value(values: Column, key: str) -> Column:
    """Value of the last pair in ``values`` whose key equals ``key`` exactly, else null."""
    matching = F.filter(values, lambda pair: pair["key"] == F.lit(key))
    return F.try_element_at(matching, F.lit(-1))["value"]
