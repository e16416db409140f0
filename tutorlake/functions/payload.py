"""Schema-on-read of JSON bodies with a validity flag.

A body is valid when it is a JSON object whose declared fields, when present
and non-null, have their declared types (integral numbers for ints, true or
false for booleans, arrays for lists, objects for list items).  Text fields
take any JSON value and unknown fields are ignored.  Spark's JSON reader
routes a body that breaks any of this into a corrupt-record field, which is
what the flag reads; nothing is parsed twice.

The reader stops at the end of the first object, so a body is parsed as the
only item of a list, with the body's length behind it: text after the object,
or a second object, then breaks the list or makes it longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tutorlake.functions.columns import is_blank
from tutorlake.schemas import PAYLOAD_OBJECT_LISTS, PAYLOADS

CORRUPT = "_corrupt_record"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parsed_items(text: Column, body: T.StructType) -> Column:
    """The objects that a text holds, as ``items``, with the corrupt-record field and the text's length."""
    schema = T.StructType([T.StructField("items", T.ArrayType(body)), T.StructField("length", T.IntegerType()),
                           T.StructField(CORRUPT, T.StringType())])
    return F.from_json(F.concat(F.lit('{"items":['), text, F.lit('],"length":'), F.char_length(text).cast("string"), F.lit("}")), schema, JSON_OPTIONS)


def only_item(parsed: Column) -> Column:
    return F.get(parsed.getField("items"), F.lit(0))


def is_one_object(parsed: Column, text: Column) -> Column:
    """True when ``parsed_items`` found one object of the declared types and nothing else."""
    return F.coalesce(parsed.getField(CORRUPT).isNull() & (parsed.getField("length") == F.char_length(text))
                      & (F.size(parsed.getField("items")) == 1) & only_item(parsed).isNotNull(), F.lit(False))


def validity(feed: str, parsed: Column, payload: str | Column = "raw_payload") -> Column:
    """True when the body is a valid payload for the feed (never NULL)."""
    text = F.col(payload) if isinstance(payload, str) else payload
    ok = (~is_blank(text)) & is_one_object(parsed, text)
    for field in PAYLOAD_OBJECT_LISTS.get(feed, []):
        ok = ok & ~F.coalesce(F.exists(only_item(parsed).getField(field), lambda x: x.isNull()), F.lit(False))
    return F.coalesce(ok, F.lit(False))


def with_payload(df: DataFrame, feed: str, payload: str = "raw_payload",
                 parsed_col: str = "_p", valid_col: str = "payload_valid") -> DataFrame:
    """Add the parsed body (fields NULLed when invalid) and its validity flag.

    A frame that already carries both (a stored parsed layer) is returned as is,
    so bodies are parsed once per layer, not once per consumer.
    """
    if parsed_col in df.columns and valid_col in df.columns:
        return df
    df = df.withColumn("_raw_parse", parsed_items(F.col(payload), PAYLOADS[feed]))
    df = df.withColumn(valid_col, validity(feed, F.col("_raw_parse"), payload))
    return (df.withColumn(parsed_col, F.when(F.col(valid_col), only_item(F.col("_raw_parse"))))
              .drop("_raw_parse"))


def field(name: str, parsed_col: str = "_p") -> Column:
    return F.col(parsed_col).getField(name)
