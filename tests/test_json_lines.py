"""The JSON object check on hand-made lines, including malformed ones."""

import pytest
from pyspark.sql import functions as F

from tutorlake.functions.json import is_json_object, parse_json_objects

# Made-up log lines for the test: good objects, nested values, and broken lines.
CASES = [
    ('{"uid":"2"}', True),
    ("{}", True),
    ('  {"a":1}  ', True),
    ('{"a":{"b":[1,{"c":2}]}}', True),
    ('{"a":"brace } inside","b":"quote \\" and [ bracket"}', True),
    ('{"a":' * 10 + "1" + "}" * 10, True),
    ('{"a":[[[[1]]]]}', True),
    ('{"a":"' + "\\n" * 50_000 + '"}', True),
    ('{"a":[' + ",".join(['{"b":1.5}'] * 20_000) + "]}", True),
    ('[{"uid":1}]', False),
    ("null", False),
    ("42", False),
    ('"text"', False),
    ('{"uid":', False),
    ("", False),
    ("   ", False),
    ('{"a":1} trailing', False),
    ('{"a":1}}', False),
    ('{"a":1} {"b":2}', False),
    ('{"a":1},{"b":2}', False),
    ('{"a":1}]', False),
    ('{"a":01.5}', False),
    ('{"a":1,}', False),
]


@pytest.mark.parametrize("line,expected", CASES, ids=range(len(CASES)))
def test_is_json_object(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(is_json_object(F.col("line"))).first()[0] is expected


def test_values_keep_their_text(spark):
    line = r'{"a":1.50, "b" : 1e2,"c":12345678901234567890.12345678901234567890,"d":7,"e":[1,"x"],"f":"\":2.50","g":-0.10}'
    rows = parse_json_objects(spark.createDataFrame([(line,)], "line string"), "line", list("abcdefgh"))
    assert tuple(rows.select("_parsed.*").first())[:8] == (
        "1.50", "1e2", "12345678901234567890.12345678901234567890", "7", '[1,"x"]', '":2.50', "-0.10", None)
