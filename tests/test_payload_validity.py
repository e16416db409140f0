"""Payload validity against a plain-Python reading of the same rule."""

import json

import pytest
from pyspark.sql import functions as F

from tutorlake.functions.payload import with_payload
from tutorlake.schemas import PAYLOAD_OBJECT_LISTS, PAYLOADS
from tutorlake.sources.feeds import read_feed


def _type_ok(value, dtype) -> bool:
    name = dtype.typeName()
    if value is None or name == "string":
        return True
    if name == "integer":
        return isinstance(value, int) and not isinstance(value, bool) and -2**31 <= value < 2**31
    if name == "boolean":
        return isinstance(value, bool)
    if name == "array":
        if not isinstance(value, list):
            return False
        return all(_type_ok(v, dtype.elementType) for v in value)
    if name == "struct":
        return isinstance(value, dict) and all(
            _type_ok(value.get(f.name), f.dataType) for f in dtype.fields)
    raise AssertionError(name)


def python_valid(text, feed) -> bool:
    if text is None or text.strip(" ") == "":
        return False
    try:
        body = json.loads(text)
    except ValueError:
        return False
    if not isinstance(body, dict):
        return False
    for field in PAYLOADS[feed].fields:
        if not _type_ok(body.get(field.name), field.dataType):
            return False
    for name in PAYLOAD_OBJECT_LISTS.get(feed, []):
        if isinstance(body.get(name), list) and any(x is None for x in body[name]):
            return False
    return True


@pytest.mark.parametrize("feed", sorted(PAYLOADS))
def test_validity_matches_python(spark, data_root, feed):
    df = with_payload(read_feed(spark, f"{data_root}/odd", feed), feed)
    rows = df.select("raw_payload", "payload_valid").collect()
    mismatches = [r.raw_payload for r in rows if python_valid(r.raw_payload, feed) != r.payload_valid]
    assert mismatches == []


def test_edge_bodies(spark):
    # Made-up bodies covering each way a payload can be invalid.
    bodies = ['{}', 'null', '[1]', '{"hints_used": 1}', '{"answers": [{"hints_used": "two"}]}',
              '{"answers": [null]}', '{"answers": {"a": 1}}', "{'a': 1}", '  ', '', None,
              '{"possible_confusion": "yes"}', '{"user_prompt": {"nested": true}}',
              '{"answers": []} xyz', '{} {}', '{},{}', '{}]', '{}],"end":1}', '{"a": 1}}',
              '{"answers": [{"question_version": 2.5}]}', '{"detected_concepts": ["a", null]}']
    df = spark.createDataFrame([(b,) for b in bodies], "raw_payload string")
    got = {r.raw_payload: r.payload_valid
           for r in with_payload(df, "learning_events").select("raw_payload", "payload_valid").collect()}
    for body in bodies:
        assert got[body] == python_valid(body, "learning_events"), body
    assert got['{}'] is True and got['null'] is False
