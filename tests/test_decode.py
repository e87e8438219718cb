"""Strict JSON decoding of block heads and transactions."""

import json
import re

import pytest

from blockpulse.functions.json_strict import Field, decode
from blockpulse.operators import decode as decode_ops
from blockpulse.plans import ledger as ledger_plans

TXN = {"hash": "0xh", "blockHash": "0xb", "from": "0xF", "to": "0xT", "value": "12"}


def run(spark, texts, fields, nullable=()):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, payload string")
    out = decode(df, "payload", fields, nullable).orderBy("id").collect()
    return [(r.error, tuple(r[f.name] for f in fields)) for r in out]


def txn(**overrides):
    d = dict(TXN)
    d.update(overrides)
    return json.dumps({k: v for k, v in d.items() if v is not ...})


@pytest.mark.parametrize(
    "text,error",
    [
        (txn(), None),
        (json.dumps({**TXN, "accessList": [{"address": "0x1", "storageKeys": []}]}), None),
        (txn(to=None), "missing"),
        (txn(to=...), "missing"),
        (json.dumps({**{k: v for k, v in TXN.items() if k != "to"}, "To": "0xT"}), "missing"),
        (txn(value=12), "bad_type"),
        (txn(value={"x": 1}), "bad_type"),
        (txn().replace('"', "'"), "not_json"),
        (txn()[:-5], "not_json"),
        ("[" + txn() + "]", "not_json"),
        (txn() + " trailing", "not_json"),
        (txn() + "}", "not_json"),
        (txn() + '{"a":1}', "not_json"),
        (txn() + " \n\t", None),
        ('{"to": null, "value": 5}', "missing"),
    ],
)
def test_transaction_cases(spark, text, error):
    fields = decode_ops.TXN_FIELDS
    [(got, values)] = run(spark, [text], fields)
    assert got == error
    if error is None:
        assert values == ("0xh", "0xb", "0xF", "0xT", "12")


def test_duplicate_key_takes_last_value(spark):
    text = '{"hash":"0xh","blockHash":"0xb","from":"0xF","to":"0xT","value":"1","value":"2"}'
    [(error, values)] = run(spark, [text], decode_ops.TXN_FIELDS)
    assert error is None and values[-1] == "2"


@pytest.mark.parametrize(
    "number,expected",
    [("12", 12), ("12.0", 12), ("1e3", 1000), ('"12"', 12), ("12.5", None), ("true", None), ('"0x10"', None), ("1e30", None)],
)
def test_block_number_forms(spark, number, expected):
    text = '{"hash":"0xh","miner":"0xM","parentHash":"0xp","number":%s}' % number
    [(error, values)] = run(spark, [text], decode_ops.HEAD_FIELDS)
    if expected is None:
        assert error == "bad_type"
    else:
        assert error is None and values[2] == expected


def test_nullable_field_allows_json_null(spark):
    text = txn(to=None)
    [(error, values)] = run(spark, [text], decode_ops.TXN_FIELDS, nullable=("to_address",))
    assert error is None and values[3] is None


def _json_model(payload, fields):
    """A sequential model of the decoder built on Python's json module."""

    def bad_constant(x):
        raise ValueError(x)

    try:
        obj = json.loads(payload, parse_constant=bad_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    if any(obj.get(f.key) is None for f in fields):
        return "missing", None
    out = []
    for f in fields:
        v = obj[f.key]
        if f.kind == "string":
            if not isinstance(v, str):
                return "bad_type", None
            out.append(v)
        else:
            if isinstance(v, bool):
                return "bad_type", None
            if isinstance(v, int):
                n = v
            elif isinstance(v, float) and v.is_integer():
                n = int(v)
            elif isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
                n = int(v)
            else:
                return "bad_type", None
            if not -(2**63) <= n < 2**63:
                return "bad_type", None
            out.append(n)
    return None, tuple(out)


@pytest.mark.parametrize("feed", ["head", "txn"])
def test_decoder_matches_json_model_on_every_payload(spark, sf001, feed):
    if feed == "head":
        decoded, fields = decode_ops.decoded_heads(ledger_plans.head_frames(spark, sf001)), decode_ops.HEAD_FIELDS
    else:
        decoded, fields = decode_ops.decoded_txns(ledger_plans.txn_frames(spark, sf001)), decode_ops.TXN_FIELDS
    names = [f.name for f in fields]
    rows = decoded.select("payload", "error", *names).collect()
    assert rows
    for r in rows:
        error, values = _json_model(r.payload, fields)
        assert r.error == error
        if error is None:
            assert tuple(r[n] for n in names) == values


def test_accepted_plus_rejected_equals_payloads(spark, sf001):
    h, t = ledger_plans.head_frames(spark, sf001), ledger_plans.txn_frames(spark, sf001)
    payload_rows = ledger_plans.sse_payloads(spark, sf001).count()
    accepted = decode_ops.decode_block_heads(h).count() + decode_ops.decode_transactions(t).count()
    rejects = decode_ops.decode_rejects(h, t)
    non_oversize = rejects.where("error != 'oversize'").count()
    assert accepted + non_oversize == payload_rows
    assert rejects.where("error = 'oversize'").count() == ledger_plans.oversize_frames(spark, sf001).count()


def test_field_helper_is_case_sensitive(spark):
    [(error, _)] = run(spark, ['{"Hash":"x"}'], [Field("hash", "hash")])
    assert error == "missing"


def test_digits_with_a_final_line_feed_are_no_number(spark):
    from pyspark.sql import functions as F

    from blockpulse.functions.json_strict import long_value
    from blockpulse.functions.values import value_wei

    row = spark.createDataFrame([("12\n", '{"n": "12\\n"}'), ("12", '{"n": "12"}')], "v string, j string")
    number = long_value(F.variant_get(F.parse_json("j"), "$.n", "variant"))
    assert [tuple(r) for r in row.select(value_wei(F.col("v")).cast("string"), number).collect()] == [(None, None), ("12", 12)]
