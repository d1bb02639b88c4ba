"""Alarms for provinces without successful orders, raised by event time alone."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rechargeflow.config import SUCCESS_CODE, micros
from rechargeflow.operators.facts import FACTS_CTE
from rechargeflow.operators.records import classified_log
from rechargeflow.sources.dimension import province_lookup
from rechargeflow.streaming.delta_store import DeltaLog
from rechargeflow.streaming.log_end import LogEnd, is_end

SILENCE = dt.timedelta(minutes=30)
_SPAN = "province string, success boolean, first_us long, last_us long, seen timestamp"
_EVENT = "province string, silent_us long, resumed_us long"


def _spans(watched: list[str], silence_us: int):
    """Sum up records before they are shuffled.

    Successes less than ``silence_us`` apart can't enclose a silence, so the first and last
    of each slice of that length are enough. Every watched province also gets the batch's
    first and last record of any kind, as time passes for those without records too.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if rows.empty:
                continue
            parts = []
            time = rows.loc[~rows["is_end"], "us"]
            if len(time):
                parts.append(pd.DataFrame({"province": watched, "success": False, "first_us": time.min(), "last_us": time.max()}))
            good = rows[rows["province"].notna()]
            if len(good):
                slices = good.groupby(["province", good["us"] // silence_us])["us"].agg(first_us="min", last_us="max").reset_index("province")
                parts.append(slices.assign(success=True))
            if rows["is_end"].any():
                parts.append(pd.DataFrame({"province": watched, "success": False, "first_us": None, "last_us": None, "seen": rows["us"].max()}))
            out = pd.concat(parts, ignore_index=True)
            seen = out["seen"].fillna(out["last_us"]) if "seen" in out else out["last_us"]
            out["seen"] = pd.to_datetime(seen.astype("int64"), unit="us")
            yield out.astype({"first_us": "Int64", "last_us": "Int64"})[["province", "success", "first_us", "last_us", "seen"]]

    return run


class Watch:
    """What is known of one province: when the current silence began, whether it
    raised an alarm, later successes that aren't settled yet, and the log's span."""

    def __init__(self, saved: str | None, silence_us: int):
        self.silence_us = silence_us
        self.since, self.raised, self.later, self.start, self.end = json.loads(saved) if saved else (None, False, [], None, None)

    def saved(self) -> str:
        return json.dumps([self.since, self.raised, self.later, self.start, self.end])

    def add(self, success: bool, first: int, last: int) -> None:
        if success:
            self.later.append((first, last))
        else:
            self.start = first if self.start is None else min(self.start, first)
            self.end = last if self.end is None else max(self.end, last)

    def settle(self, now: int) -> Iterator[tuple[int, int | None]]:
        """Alarms as (silent since, resumed at) up to ``now``, before which nothing can arrive any more."""
        if self.start is None or self.start >= now:
            return
        if self.since is None:
            self.since = self.start
        for first, last in sorted(s for s in self.later if s[0] < now):
            if first - self.since > self.silence_us:
                yield self.since, first
            if last > self.since:
                self.since, self.raised = last, False
        self.later = [s for s in self.later if s[0] >= now]
        if not self.raised and min(now, self.end) - self.since > self.silence_us:
            self.raised = True
            yield self.since, None


def _follow(silence_us: int):
    def run(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watch = Watch(state.get[0] if state.exists else None, silence_us)
        if not state.hasTimedOut:
            for spans in frames:
                for success, first, last in spans.loc[spans["first_us"].notna(), ["success", "first_us", "last_us"]].itertuples(index=False):
                    watch.add(bool(success), int(first), int(last))
        now = state.getCurrentWatermarkMs()
        events = list(watch.settle(now * 1000))
        state.update((watch.saved(),))
        # Look again as soon as time has passed, whether or not records come.
        state.setTimeoutTimestamp(now + 1)
        if events:
            yield pd.DataFrame({"province": key[0], "silent_us": [e[0] for e in events], "resumed_us": pd.array([e[1] for e in events], "Int64")})

    return run


class SilenceAlarms:
    """Watches every province of the dimension for more than ``silence`` without a successful order.

    Alarms depend on the log's time only: one is raised when any records show that the time
    is over and ``lateness``, by which one partition may be read ahead of another, has passed too.
    """

    def __init__(self, spark: SparkSession, root: str, provinces: DataFrame, silence: dt.timedelta = SILENCE,
                 lateness: dt.timedelta = dt.timedelta(minutes=5)):
        self.root = root.rstrip("/")
        self.provinces = province_lookup(provinces)
        self.silence_us = micros(silence)
        self.lateness = lateness
        self.end = LogEnd(spark, f"{self.root}/end")
        self.events = DeltaLog(spark, f"{self.root}/alarms", _EVENT)

    def start(self, log_stream: DataFrame, trigger: str | None = "10 seconds") -> StreamingQuery:
        # The dimension has one row per province.
        watched = sorted(r[0] for r in self.provinces.select("province_name").distinct().collect())
        success = F.col("recharge") & F.col("reason").isNull() & (F.col("result_code") == SUCCESS_CODE)
        records = classified_log(log_stream).select("timestamp", F.when(success, F.col("province_code")).alias("province_code"))
        named = records.join(self.provinces, "province_code", "left").select("timestamp", F.col("province_name").alias("province"))
        timed = self.end.added_to(named).select("province", F.unix_micros("timestamp").alias("us"), is_end().alias("is_end"))
        spans = timed.mapInPandas(_spans(watched, self.silence_us), _SPAN).withWatermark("seen", f"{micros(self.lateness)} microseconds")
        alarms = spans.groupBy("province").applyInPandasWithState(
            _follow(self.silence_us), _EVENT, "watch string", "append", GroupStateTimeout.EventTimeTimeout
        )
        writer = alarms.writeStream.foreachBatch(self.events.write).option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()

    def alarms(self) -> DataFrame:
        """One row per alarm; ``resumed_at`` is filled in when the province's next success is known."""
        time = lambda us: F.timestamp_micros(us)
        alarms = self.events.committed().groupBy("province", "silent_us").agg(F.max("resumed_us").alias("resumed_us"))
        return alarms.select(
            "province", time(F.col("silent_us")).alias("silent_since"), time(F.col("silent_us") + self.silence_us).alias("alarm_at"),
            time(F.col("resumed_us")).alias("resumed_at"),
        )


# Reference SQL (DuckDB).
SILENCE_ALARMS_SQL = FACTS_CTE + """,
span as (select min("timestamp") as first_seen, max("timestamp") as last_seen from topup_log),
successes as (
  select p.province_name as province, f."timestamp" as moment from facts f join province_codes p using (province_code) where f.succ = 1
  union select province_name, first_seen from province_codes, span
),
gaps as (select province, moment, lead(moment) over (partition by province order by moment) as resumed_at from successes)
select province, moment as silent_since, moment + interval 30 minutes as alarm_at, resumed_at
from gaps, span where coalesce(resumed_at, last_seen) > moment + interval 30 minutes
"""
