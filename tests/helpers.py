"""Building small inputs for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from rechargeflow.sources.bus import BUS_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2017, 4, 12, 0, 0, tzinfo=UTC)


def bus_log(spark: SparkSession, values, topic="topup.notify", partition=0, start_offset=0, times=None) -> DataFrame:
    """A bus log holding ``values`` at consecutive offsets of one partition."""
    rows = []
    for i, v in enumerate(values):
        ts = times[i] if times is not None else T0 + dt.timedelta(seconds=i)
        rows.append((topic, partition, start_offset + i, ts, None, v))
    return spark.createDataFrame(rows, BUS_SCHEMA)


# A three-row province dimension for the tests: the codes the golden log uses.
def provinces(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [("100", "北京"), ("200", "广东"), ("210", "上海")], "province_code string, province_name string"
    )


# A made-up recharge log: ten notifications covering the KPI rules.
GOLDEN = [
    '{"serviceName":"reChargeNotifyReq","requestId":"20170412030013393001","receiveNotifyTime":"20170412030016393","bussinessRst":"0000","chargefee":"1000","provinceCode":"200"}',
    '{"serviceName":"RECHARGENOTIFYREQ","requestId":"20170412030059999002","receiveNotifyTime":"20170412030100499","bussinessRst":"0000","chargefee":3000,"provinceCode":200,"extra":"x"}',
    '{"serviceName":"reChargeNotifyReq","requestId":"20170412030100000003","receiveNotifyTime":"20170412030109000","bussinessRst":"1001","chargefee":"5000","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","requestId":"20170412030510000004","receiveNotifyTime":"20170412030512000","bussinessRst":"0000","chargefee":"49.99","provinceCode":"999"}',
    '{"serviceName":"otherReq"}',
    '{"serviceName":"reChargeNotifyReq","requestId":"20170412235959900006","receiveNotifyTime":"20170413000000100","bussinessRst":"0000","chargefee":"2000","provinceCode":"210"}',
    '{"serviceName":"reChargeNotifyReq","requestId":"20170413000001000007","receiveNotifyTime":"20170413000000750","bussinessRst":"0000","chargefee":"500","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","requestId":"20170412030013393001","receiveNotifyTime":"20170412030016393","bussinessRst":"0000","chargefee":"1000","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","requestId":"20170412040000000009","receiveNotifyTime":"20170412040001000","bussinessRst":"2002","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","requestId":"20170412040030000010","receiveNotifyTime":"20170412040031000","bussinessRst":0,"chargefee":"700","provinceCode":"200"}',
]


def rows(df, *columns):
    """Sorted plain tuples of ``columns`` (all columns when none given)."""
    cols = columns or tuple(df.columns)
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def notification(request_id: str, code: str = "0000", province: str = "100") -> str:
    """A made-up log line of an order that took a second; ``request_id`` starts with 17 digits of time."""
    return json.dumps({
        "serviceName": "reChargeNotifyReq", "requestId": request_id, "receiveNotifyTime": request_id[:17],
        "bussinessRst": code, "chargefee": "100", "provinceCode": province,
    })


def drop(log: DataFrame, folder, name: str) -> None:
    """Put ``log`` as one file into a folder that a stream reads."""
    stage = folder.parent / f"stage-{name}"
    log.coalesce(1).write.parquet(str(stage))
    folder.mkdir(exist_ok=True)
    next(stage.glob("*.parquet")).rename(folder / f"{name}.parquet")
