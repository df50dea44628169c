import pytest

from ledgerloom.operators.clean import json_valid


def test_json_must_be_strict(spark):
    texts = {'{"a": 1}': True, "{'a': 1}": False, '{"a": "x\ny"}': False, '{"k": 5} junk': False, "null": True, "": False, "[1": False}
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_valid("t"))
    assert dict(map(tuple, frame.collect())) == texts
