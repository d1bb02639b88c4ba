"""Dropped JSON-lines files: cleaning, line numbers, audit and ingest (made-up files)."""

import os

from rechargeflow.operators import landing
from rechargeflow.sources.landing import read_landing_files, read_landing_lines, stream_landing_table
from rechargeflow.streaming.jobs import LandingIngest
from tests.helpers import GOLDEN, rows


def _write(folder, name, text, encoding="utf-8"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_read_clean_and_audit(spark, tmp_path):
    folder = str(tmp_path / "drop")
    # Windows line ends, a byte-order mark, a blank line and a bad line.
    _write(folder, "a.jsonl", "﻿" + GOLDEN[0] + "\r\n" + "   \r\n" + "{bad\r\n" + GOLDEN[4] + "\r\n")
    _write(folder, "b.jsonl", GOLDEN[1] + "\n" + GOLDEN[2])
    lines = read_landing_files(spark, folder)
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(os.path.basename(r["file_name"]), []).append(r["line_no"])
    assert sorted(by_file["a.jsonl"]) == [1, 2, 3, 4] and sorted(by_file["b.jsonl"]) == [1, 2]
    audit = {os.path.basename(r["file_name"]): (r["lines"], r["blank"], r["rejected"], r["facts"], r["other"])
             for r in landing.landing_file_audit(lines).collect()}
    assert audit == {"a.jsonl": (4, 1, 1, 1, 1), "b.jsonl": (2, 0, 0, 2, 0)}
    facts = rows(landing.landing_fact_rows(lines), "line_no", "succ", "money")
    assert [f[0] for f in facts] == [1, 1, 2]


def test_ingest_each_file_once(spark, tmp_path):
    src = str(tmp_path / "src")
    table = spark.createDataFrame(
        [("f1", 1, GOLDEN[0], None), ("f1", 2, "{bad", None), ("f1", 3, "﻿" + GOLDEN[1] + "\r", None)],
        "file_name string, line_no bigint, value string, modified_at timestamp",
    )
    stage = str(tmp_path / "stage")
    table.coalesce(1).write.parquet(stage)
    os.makedirs(src)
    f = [x for x in os.listdir(stage) if x.endswith(".parquet")][0]
    os.rename(os.path.join(stage, f), os.path.join(src, "lines.parquet"))
    ingest = LandingIngest(spark, str(tmp_path / "ingest"))
    for _ in range(2):  # a restart picks up nothing twice
        ingest.start(stream_landing_table(spark, src), trigger=None).awaitTermination()
    assert rows(ingest.fact_rows(), "file_name", "line_no") == [("f1", 1), ("f1", 3)]
    assert rows(ingest.quarantine(), "line_no", "reason") == [(2, "bad_json")]


def test_line_numbers_across_splits(spark, tmp_path):
    folder = str(tmp_path / "big")
    lines = [f'{{"serviceName":"n{i}"}}' for i in range(3000)]
    _write(folder, "big.jsonl", "\n".join(lines) + "\n")
    _write(folder, "small.jsonl", lines[0] + "\r\n" + lines[1])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")  # force several splits per file
    try:
        got = read_landing_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = sorted((r["line_no"], r["value"]) for r in got if r["file_name"].endswith("big.jsonl"))
    assert big == [(i + 1, v) for i, v in enumerate(lines)]
    small = sorted((r["line_no"], r["value"]) for r in got if r["file_name"].endswith("small.jsonl"))
    assert small == [(1, lines[0] + "\r"), (2, lines[1])]


def test_ingest_raw_files_stream(spark, tmp_path):
    folder = str(tmp_path / "drop")
    _write(folder, "a.jsonl", GOLDEN[0] + "\r\n{bad\r\n" + GOLDEN[1] + "\r\n")
    ingest = LandingIngest(spark, str(tmp_path / "ingest"))
    ingest.start(read_landing_lines(spark, folder, stream=True), trigger=None).awaitTermination()
    assert [r[1] for r in rows(ingest.fact_rows(), "file_name", "line_no")] == [1, 3]
