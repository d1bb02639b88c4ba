"""JSON decoding and the reject reasons, on made-up log lines."""

import pytest
from rechargeflow.functions.times import compact_time
from pyspark.sql import functions as F

from rechargeflow.operators import records, rejects
from rechargeflow.operators.facts import fact_table
from tests.helpers import GOLDEN, bus_log

BASE = GOLDEN[0]


def _decoded(spark, values):
    return {r["offset"]: r for r in records.decode_logs(bus_log(spark, values)).collect()}


def test_corrupt_lines(spark):
    values = ["{bad", "", "null", "[1]", '[{"serviceName":"x"}]', BASE + "}}", BASE + " junk", BASE + "] [",
              '{"a":{"b":1}}] [', None, "  " + BASE + "\t", "plain heartbeat"]
    got = _decoded(spark, values)
    assert [got[i]["corrupt"] for i in range(len(values))] == [True] * 10 + [False, True]
    assert all(got[i]["service_name"] is None for i in range(10))


def test_fields_as_text(spark):
    line = ('{"serviceName":"x","requestId":"r","receiveNotifyTime":"t","bussinessRst":0,'
            '"chargefee":257.90,"provinceCode":318,"ext":{"provinceCode":1}}')
    row = _decoded(spark, [line])[0]
    assert (row["result_code"], row["charge_fee"], row["province_code"]) == ("0", "257.90", "318")


def test_keys_are_case_sensitive_and_escapes_decode(spark):
    got = _decoded(spark, ['{"ServiceName":"reChargeNotifyReq"}', '{"serviceName":"a","provinceCode":"\\uff14\\uff12"}'])
    assert got[0]["service_name"] is None and not got[0]["corrupt"]
    assert got[1]["province_code"] == "４２"


def test_service_match_ignores_case_not_space(spark):
    lines = [BASE.replace("reChargeNotifyReq", n) for n in ("RECHARGENOTIFYREQ", " reChargeNotifyReq", "reChargeNotifyReq\\t")]
    kept = records.filter_service(bus_log(spark, lines)).collect()
    assert [r["offset"] for r in kept] == [0]


REASONS = [
    ("bad_json", "{bad"),
    ("missing_service", BASE.replace('"serviceName"', '"ServiceName"')),
    ("bad_fee", BASE.replace('"chargefee":"1000"', '"chargefee":"abc"')),
    ("bad_fee", BASE.replace('"chargefee":"1000"', '"chargefee":"1,000"')),
    ("bad_fee", BASE.replace('"chargefee":"1000"', '"chargefee":"NaN"')),
    ("bad_request_id", BASE.replace('"requestId":"20170412030013393001"', '"requestId":"20171312030013393001"')),
    ("bad_request_id", BASE.replace('"requestId":"20170412030013393001"', '"requestId":"2017041203"')),
    ("bad_notify_time", BASE.replace('"receiveNotifyTime":"20170412030016393"', '"receiveNotifyTime":"2017041203001639"')),
    ("bad_notify_time", BASE.replace('"receiveNotifyTime":"20170412030016393"', '"receiveNotifyTime":null')),
    ("missing_result", BASE.replace('"bussinessRst":"0000",', "")),
    ("missing_fee", BASE.replace('"chargefee":"1000",', "")),
    ("missing_province", BASE.replace(',"provinceCode":"200"', "")),
]


def test_each_reject_reason(spark):
    got = {r["offset"]: r["reason"] for r in rejects.rejected_records(bus_log(spark, [v for _, v in REASONS])).collect()}
    assert [got.get(i) for i in range(len(REASONS))] == [reason for reason, _ in REASONS]


def test_valid_edge_values_are_facts(spark):
    lines = [
        BASE.replace('"chargefee":"1000"', '"chargefee":"1e3"'),
        BASE.replace('"chargefee":"1000"', '"chargefee":"-2000"'),
        BASE.replace('"bussinessRst":"0000"', '"bussinessRst":"2002"').replace('"chargefee":"1000",', ""),
        BASE.replace('"chargefee":"1000"', '"chargefee":"1.005"'),
    ]
    facts = {r["offset"]: r for r in fact_table(bus_log(spark, lines)).collect()}
    assert str(facts[0]["money"]) == "1000.00" and str(facts[1]["money"]) == "-2000.00"
    assert facts[2]["succ"] == 0 and str(facts[2]["money"]) == "0.00"
    assert str(facts[3]["money"]) == "1.01"


def test_every_line_is_fact_reject_or_other(spark):
    values = GOLDEN + [v for _, v in REASONS]
    log = bus_log(spark, values)
    facts = fact_table(log).count()
    bad = rejects.rejected_records(log).count()
    other = records.classified_log(log).where("reason is null and not recharge").count()
    assert facts + bad + other == len(values)


def test_strict_mode_fails(spark):
    with pytest.raises(Exception) as err:
        fact_table(bus_log(spark, ["{bad"]), strict=True).collect()
    assert "rejected log record" in str(err.value)


def test_times_and_fees_are_checked_to_their_last_character(spark):
    times = ["20170412030059999", "20170412030060000", "20170412030059999\n", "201704120300599990"]
    got = spark.createDataFrame([(t,) for t in times], "t string").select(compact_time(F.col("t")).isNotNull().alias("ok"))
    assert [r["ok"] for r in got.collect()] == [True, False, False, False]
    line = '{"serviceName":"reChargeNotifyReq","requestId":"20170412030013393001","receiveNotifyTime":"20170412030016393","bussinessRst":"%s","chargefee":"%s","provinceCode":"200"}'
    cases = [("1001", "1e20"), ("0000", "1e20"), ("0000", "1000\\n"), ("0000", "1000")]
    reasons = records.classified_log(bus_log(spark, [line % c for c in cases])).orderBy("offset").select("reason")
    assert [r["reason"] for r in reasons.collect()] == [None, "bad_fee", "bad_fee", None]


def test_numbers_keep_their_text(spark):
    # Made-up lines: numbers with trailing zeros, and the same keys again inside other objects.
    lines = [
        '{"provinceCode":318.10,"bussinessRst":0.00,"chargefee":257.90}',
        '{"ext":{"a":[{"chargefee":5.00}],"t":"}\\"{"},"chargefee": 5.0,"provinceCode":"318.10"}',
        '{"chargefee":"7.5","ext":{"chargefee":7.50}}',
        '{"chargefee":1e3,"provinceCode":318}',
        '{"ext":' + '{"chargefee":1.0,"a":[' * 9 + "{}" + "]}" * 9 + ',"chargefee":257.90,"x":{"chargefee":5.00}}',
        '{"k}\\"chargefee":1.0,"chargefee":257.90,"t":"\\n{chargefee"}',
    ]
    decoded = records.decode_logs(bus_log(spark, lines)).orderBy("offset").collect()
    assert [(r["province_code"], r["result_code"], r["charge_fee"]) for r in decoded] == [
        ("318.10", "0.00", "257.90"), ("318.10", None, "5.0"), (None, None, "7.5"), ("318", None, "1e3"),
        (None, None, "257.90"), (None, None, "257.90"),
    ]
