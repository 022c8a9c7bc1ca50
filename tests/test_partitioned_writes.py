"""Tables are written by partition without holding the rows of a task in memory."""

from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

import claimspark
from claimspark.session import OPEN_PARTITIONS_CONF, write_partitioned

WRITE = """
import sys
from claimspark.session import build_session, write_partitioned
folder = sys.argv[1]
log = {"spark.eventLog.enabled": "true", "spark.eventLog.dir": folder, "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false"}
spark = build_session(master="local[2]", **log)
write_partitioned(spark.range(20_000).selectExpr("id", "id % 5 as year"), folder + "/table", ["year"])
spark.stop()
"""


def test_writing_tasks_hold_no_rows(scratch):
    """The event log tells how much memory each task took to sort or group rows."""
    subprocess.run([sys.executable, "-c", WRITE, scratch], cwd=Path(claimspark.__file__).parents[1], check=True, timeout=120)
    events = [json.loads(line) for log in Path(scratch).glob("local-*") for line in log.read_text().splitlines()]
    tasks = [event["Task Metrics"] for event in events if event["Event"] == "SparkListenerTaskEnd"]
    assert sum(task["Output Metrics"]["Records Written"] for task in tasks) == 20_000
    assert {task["Peak Execution Memory"] for task in tasks} == {0}


def test_more_partitions_than_open_files(spark, scratch):
    before = spark.conf.get(OPEN_PARTITIONS_CONF)
    rows = spark.range(3_000).selectExpr("id", "if(id % 100 = 0, null, id % 100) as part")
    write_partitioned(rows, f"{scratch}/table", ["part"])
    assert len(list(Path(scratch, "table").glob("part=*"))) == 100
    stored = spark.read.schema("id long, part long").parquet(f"{scratch}/table")
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    assert spark.conf.get(OPEN_PARTITIONS_CONF) == before
