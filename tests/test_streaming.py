"""Incremental jobs: each file once across reruns, and results independent of batch sizes."""

import os

from pyspark.sql.types import StructType

from harmonia.sources.csv import csv_scan, text_schema

COLS = ["Rate_type", "Country_cd", "Country_name", "from_Currency", "to_Currency",
        "Exchange_rate", "Exchange_date"]


def land(folder, name, lines, mtime):
    """Write a small exchange-rate file (made up for the test) with a given landing time."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(",".join(COLS) + "\n")
        for line in lines:
            fh.write(line + "\n")
    os.utime(path, (mtime, mtime))


def test_many_files_are_listed_by_few_tasks(spark, scratch):
    for k in range(60):
        land(f"{scratch}/in", f"fx_{k}.csv", [f"1000,DE,Germany,EUR,USD,1.{k},2024-01-01"], 1_700_000_000)
    context = spark.sparkContext
    context.setJobGroup("listing", "listing")
    rows = csv_scan(spark, [f"{scratch}/in/fx_{k}.csv" for k in range(60)], COLS)
    context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert stages and all(status.getStageInfo(s).numTasks < 60 for s in stages)
    assert rows.count() == 60
