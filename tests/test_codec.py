"""Decoding rules on small messages built by the tests (the values are made
up for the test, including deliberately broken JSON)."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.codec import FULL, decode_feed, decode_json, encode_record, feed_schema, is_json_object

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("t", T.TimestampType()),
                       T.StructField("d", T.DoubleType()), T.StructField("n", T.IntegerType())])


def decode(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    return [tuple(r[0]) if r[0] is not None else (None,) * 4
            for r in df.select(decode_json(F.col("v"), SCHEMA)).collect()]


def test_partial_and_permissive_decoding(spark):
    got = decode(spark, [
        '{"a":"x","t":"2025-03-04T10:00:00.123456","zz":1}',
        '{"a":"x","t":"2025-03-04T10:00:00"}',
        '{"a":"x","t":"2025-03-04T11:00:00+01:00"}',
        '{"a":"x","t":"junk","n":1}',
        '{"a":"x","n":4.5,"d":1.5}',
        '{"a":"x","n":"4","d":"1.5"}',
        '{"a":7,"t":1704067200}',
        '{"A":"x"}',
    ])
    assert got == [
        ("x", dt.datetime(2025, 3, 4, 10, 0, 0, 123456), None, None),
        ("x", dt.datetime(2025, 3, 4, 10, 0, 0), None, None),
        ("x", dt.datetime(2025, 3, 4, 10, 0, 0), None, None),
        ("x", None, None, 1),
        ("x", None, 1.5, None),
        ("x", None, None, None),
        ("7", dt.datetime(2024, 1, 1), None, None),
        (None, None, None, None),
    ]


def test_broken_values_give_all_nulls(spark):
    broken = ['{"a":"x","t":"2025-03-04T10:', "plain text", '[{"a":"x"}]', "{}", "", None]
    assert decode(spark, broken) == [(None,) * 4] * len(broken)


def test_nothing_may_follow_the_object(spark):
    good = '{"a":"x","list":[{"b":1}]}'
    broken = [good + more for more in ("]", "] junk", "]]", "],[1", "],{}", ',{"a":"y"}', " {}", "}", " x}")]
    assert decode(spark, broken) == [(None,) * 4] * len(broken)
    assert decode(spark, [good, f" {good}\n"]) == [("x", None, None, None)] * 2
    df = spark.createDataFrame([(t,) for t in [good, *broken]], "v string")
    assert [r[0] for r in df.select(is_json_object(F.col("v"))).collect()] == [True] + [False] * len(broken)


def test_json_object_test(spark):
    texts = ['{"a":1}', "{}", "[1]", '"x"', '{"a":', "", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert [r[0] for r in df.select(is_json_object(F.col("v"))).collect()] == [True, True, False, False, False, False,
                                                                                 False]


def test_emergency_shapes_share_one_schema(spark):
    msgs = [
        b'{"id":"1","incidentId":"i","type":"Fire","hasIncident":true,"nearbyServices":2,"serviceTypes":["b","a","a"]}',
        b'{"id":"2","incidentId":"j","type":"Medical","severity":"High","responseTime":12}',
        b'{"id":"3","type":"None","status":"None","description":"No incidents reported","hasIncident":false}',
    ]
    df = spark.createDataFrame([(m,) for m in msgs], "value binary")
    out = decode_feed(df, "emergency_data", FULL).collect()
    assert out[0]["serviceTypes"] == ["b", "a", "a"] and out[0]["severity"] is None
    assert out[1]["responseTime"] == 12 and out[1]["nearbyServices"] is None
    assert out[2]["type"] == "None" and out[2]["incidentId"] is None


def test_encoding_round_trips(spark):
    schema = feed_schema("gps_data", FULL)
    rec = ("g1", "TRK-1", dt.datetime(2025, 3, 4, 10, 0, 0, 5), 12.5, "North", None, "51.500000,-0.100000")
    df = spark.createDataFrame([rec], schema)
    text = df.select(encode_record([F.col(c) for c in df.columns]).alias("v"))
    assert "vehicleType" not in text.first()["v"]
    back = text.select(decode_json(F.col("v"), schema).alias("r")).select("r.*").first()
    assert tuple(back) == rec


def test_json_values_are_read_strictly(spark):
    """Made-up values: odd times, text for numbers and text around objects."""
    cases = {
        '{"id": "a", "timestamp": "12:30"}': ("a", None, None),
        '{"id": "a", "timestamp": "2025"}': ("a", None, None),
        '{"id": "a", "timestamp": "2025-03-04"}': ("a", None, None),
        '{"id": "a", "timestamp": "2025-03-04T12:30:00"}': ("a", "2025-03-04 12:30:00", None),
        '{"id": "a", "timestamp": "2025-03-04T12:30:00.25+02:00"}': ("a", "2025-03-04 10:30:00.25", None),
        '{"id": "a", "timestamp": 1741082400}': ("a", "2025-03-04 10:00:00", None),
        '{"id": "a", "timestamp": 1741082400.5}': ("a", "2025-03-04 10:00:00.5", None),
        '{"id": "a", "speed": "NaN"}': ("a", None, None),
        '{"id": "a", "speed": 3}': ("a", None, 3.0),
        '{"id": "a"} junk': (None, None, None),
        '{"id": "a"}{"id": "b"}': (None, None, None),
        '{"id": "a"}, {"id": "b"}': (None, None, None),
        "{'id': 'a'}": (None, None, None),
        '[{"id": "a"}]': (None, None, None),
        "": (None, None, None),
    }
    df = spark.createDataFrame([(i, t, t.encode()) for i, t in enumerate(cases)], "n int, text string, value binary")
    got = decode_feed(df, "gps_data", keep={"text": "text"}).selectExpr("text", "id", "cast(timestamp as string) as ts", "speed").collect()
    assert {r["text"]: (r["id"], r["ts"], r["speed"]) for r in got} == cases
    objects = {r["text"] for r in df.where(is_json_object(df["text"])).collect()}
    assert objects == {t for t, expected in cases.items() if expected[0]}
