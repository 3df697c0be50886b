"""Payload copies without email addresses, and records that are nested too deeply; all made up for the tests."""

import hashlib
import json

from pyspark.sql import functions as F

from soukflow.functions.canonical import canonical_json
from soukflow.functions.pseudonyms import without_addresses


def _token(address, secret="s1"):
    return "c_" + hashlib.sha256((secret + address).encode()).hexdigest()[:24]


def test_every_address_gets_its_token(spark):
    payloads = [
        {"email": "Ada@X.io", "n": 1.0, "a@b": None},
        {"notes": ["call ada@x.io, or  ADA@x.io", {"deep": "\x1ca@b@c"}], "ok": True},
        {"text": "no address", "é": 12345678901234567890},
        {"at": "@", "spaces": "x\u2003ada@x.io\u3000y\u00a0z@z\u2028", "long": "x" * 300_000},
    ]
    texts = [json.dumps(p) for p in payloads] + ['{"e": "\\u0061da\\u0040x.io"}', "[" * 100_000, None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, payload string").repartition(3)
    found = rows.select("i", without_addresses(F.col("payload"), "s1").alias("copy")).orderBy("i").collect()
    ada = _token("ada@x.io")
    expected = [
        ({"email": ada, "n": 1.0, "a@b": None}, 1),
        ({"notes": [f"call {_token('ada@x.io,')} or  {ada}", {"deep": _token("\x1ca@b@c")}], "ok": True}, 3),
        (payloads[2], 0),
        ({**payloads[3], "at": _token("@"), "spaces": f"x\u2003{ada}\u3000y\u00a0{_token('z@z')}\u2028"}, 3),
        ({"e": ada}, 1),
    ]
    copies = [(r.copy.payload, r.copy.replaced) for r in found]
    assert copies == [(json.dumps(p, sort_keys=True), n) for p, n in expected] + [(None, None)] * 2
    other = rows.filter("i = 0").select(without_addresses(F.col("payload"), "s2")["payload"]).first()[0]
    assert json.loads(other)["email"] == _token("ada@x.io", "s2")


def test_a_record_nested_too_deeply_is_not_json(spark):
    texts = [("[" * 100_000 + "]" * 100_000,), ('{"b": 1, "a": 2}',)]
    found = spark.createDataFrame(texts, "record string").select(canonical_json(F.col("record"))).collect()
    assert [r[0] for r in found] == [None, '{"a": 2, "b": 1}']
