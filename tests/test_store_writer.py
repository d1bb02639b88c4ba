"""Writing absolute totals through a caller's client (a file-backed stand-in)."""

import datetime as dt
import glob
import json
import os
import uuid

from rechargeflow.operators import kpis, kv_store
from rechargeflow.operators.facts import fact_table
from rechargeflow.sources.store_writer import write_absolute
from tests.helpers import GOLDEN, bus_log, provinces


class FileClient:
    """Made-up store client for the test: appends its commands to a file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.fh = open(self.path, "w", encoding="utf-8")

    def hset(self, key, field, value):
        self.fh.write(json.dumps(["hset", key, field, value]) + "\n")

    def set(self, key, value):
        self.fh.write(json.dumps(["set", key, value]) + "\n")

    def expire(self, key, seconds):
        self.fh.write(json.dumps(["expire", key, seconds]) + "\n")

    def close(self):
        self.fh.close()


def _replay(folder):
    store, ttl = {}, {}
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        for line in open(path, encoding="utf-8"):
            cmd = json.loads(line)
            if cmd[0] == "hset":
                store.setdefault(cmd[1], {})[cmd[2]] = cmd[3]
            elif cmd[0] == "set":
                store[cmd[1]] = cmd[2]
            else:
                ttl[cmd[1]] = cmd[2]
    return store, ttl


def test_absolute_totals_twice_change_nothing(spark, tmp_path):
    folder = str(tmp_path / "store")
    os.makedirs(folder)
    rows = kv_store.export_key_values(kpis.all_kpis(fact_table(bus_log(spark, GOLDEN)), provinces(spark)))
    write_absolute(rows, lambda: FileClient(folder), ttl=dt.timedelta(hours=48))
    first, ttl = _replay(folder)
    write_absolute(rows, lambda: FileClient(folder), ttl=dt.timedelta(hours=48))
    second, _ = _replay(folder)
    assert first == second
    assert first["A-20170412"]["money"] == "7049.99" and first["succ-20170412"] == "5"
    assert "succ-20170412" not in ttl and ttl["A-20170412"] == 48 * 3600
