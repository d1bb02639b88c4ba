"""The golden log: ten made-up notifications with hand-derived KPI tables."""

from decimal import Decimal as D

from rechargeflow.operators import facts as fact_ops
from rechargeflow.operators import kpis, kv_store, reports
from tests.helpers import GOLDEN, bus_log, provinces, rows


def _facts(spark):
    return fact_ops.fact_table(bus_log(spark, GOLDEN))


def test_daily_overview(spark):
    got = rows(kpis.daily_overview(_facts(spark)))
    assert got == [("20170412", 8, 5, D("7049.99"), 8700), ("20170413", 1, 1, D("500.00"), -250)]


def test_hourly_orders_keep_failure_only_hours(spark):
    got = rows(kpis.hourly_orders(_facts(spark)))
    assert got == [("20170412", "03", 5, 4), ("20170412", "04", 2, 0), ("20170412", "23", 1, 1), ("20170413", "00", 1, 1)]


def test_province_success_names_and_unknown_codes(spark):
    got = rows(kpis.province_success(_facts(spark), provinces(spark)))
    assert got == sorted(
        [("20170412", "北京", 0), ("20170412", "广东", 3), ("20170412", "上海", 1), ("20170412", "999", 1), ("20170413", "广东", 1)]
    )


def test_minute_kpis(spark):
    got = rows(kpis.minute_kpis(_facts(spark)))
    assert got == [
        ("20170412", "03", "00", 3, D("5000.00")),
        ("20170412", "03", "01", 0, D("0.00")),
        ("20170412", "03", "05", 1, D("49.99")),
        ("20170412", "04", "00", 0, D("0.00")),
        ("20170412", "23", "59", 1, D("2000.00")),
        ("20170413", "00", "00", 1, D("500.00")),
    ]


def test_order_count_and_all_kpis_sizes(spark):
    facts = _facts(spark)
    assert fact_ops.batch_order_count(facts).first()["orders"] == 9
    families = kpis.all_kpis(facts, provinces(spark))
    assert families.count() == 17
    counts = {r["family"]: r["count"] for r in families.groupBy("family").count().collect()}
    assert counts == {"daily": 2, "hourly": 4, "province": 5, "minute": 6}
    # The four V2 key families and the early counter.
    exported = kv_store.export_key_values(families)
    assert exported.where("not key like 'succ-%'").count() == 33
    assert exported.count() == 35


def test_all_kpis_equal_single_family_queries(spark):
    facts = _facts(spark)
    families = kpis.all_kpis(facts, provinces(spark))
    assert rows(kpis.family(families, "daily")) == rows(kpis.daily_overview(facts))
    assert rows(kpis.family(families, "hourly")) == rows(kpis.hourly_orders(facts))
    assert rows(kpis.family(families, "province")) == rows(kpis.province_success(facts, provinces(spark)))
    assert rows(kpis.family(families, "minute")) == rows(kpis.minute_kpis(facts))


def test_minute_lookup(spark):
    minute = kpis.minute_kpis(_facts(spark))
    assert rows(reports.minute_lookup(minute, "20170412", "0300")) == [(D("5000.00"), 3)]
    assert rows(reports.minute_lookup(minute, "20170412", "0301")) == [(D("0.00"), 0)]
    assert rows(reports.minute_lookup(minute, "20170412", "0302")) == [(None, None)]


def test_minute_points_truncate_after_summing(spark):
    points = reports.minute_points(kpis.minute_kpis(_facts(spark)))
    got = {r["label"]: (r["counts"], r["amount"]) for r in points.collect()}
    assert got["201704120305"] == (1, 49)


def test_trailing_minutes_cross_midnight(spark):
    points = reports.minute_points(kpis.minute_kpis(_facts(spark)))
    got = rows(reports.trailing_minutes(points, "201704130000", 10))
    assert [g[1] for g in got][0] == "201704122351" and got[-1][1] == "201704130000"
    assert [(g[2], g[3]) for g in got] == [(0, 0)] * 8 + [(1, 2000), (1, 500)]
    assert [g[0] for g in got] == list(range(1, 11))


def test_province_bands_edges(spark):
    df = spark.createDataFrame(
        [("d", f"p{v}", v) for v in (0, 1, 999, 1000, 4999, 5000, 9999, 10000)], "day string, province string, succ bigint"
    )
    got = {r["succ"]: (r["band_low"], r["band_high"]) for r in reports.province_bands(df, "d").collect()}
    assert got == {
        0: (0, 0), 1: (1, 999), 999: (1, 999), 1000: (1000, 4999), 4999: (1000, 4999),
        5000: (5000, 9999), 9999: (5000, 9999), 10000: (10000, None),
    }


def test_export_money_text(spark):
    families = kpis.all_kpis(_facts(spark), provinces(spark))
    kv = {(r["key"], r["field"]): r["value"] for r in kv_store.export_key_values(families).collect()}
    assert kv[("A-20170412", "money")] == "7049.99"
    assert kv[("D-20170412", "M:0301")] == "0.00"
    assert kv[("A-20170412", "cost")] == "8700"
    assert kv[("succ-20170412", None)] == "5"


def test_service_and_success_code_are_parameters(spark):
    lines = [GOLDEN[0].replace("reChargeNotifyReq", "payNotifyReq"), GOLDEN[2].replace("reChargeNotifyReq", "payNotifyReq")]
    facts = fact_ops.fact_table(bus_log(spark, lines), service="PAYNOTIFYREQ", success_code="1001")
    assert rows(facts, "succ") == [(0,), (1,)]
