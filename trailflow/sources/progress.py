"""Run progress: a small append-only Parquet log of committed runs, written as a job's last step."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

RUN_LOG = "job string, run_id string, details string, committed_at timestamp_ntz"


def commit_run(spark: SparkSession, log_path: str, job: str, details: dict | None = None) -> str:
    """Record that a run of ``job`` finished; returns the run id."""
    run_id = uuid.uuid4().hex
    row = (job, run_id, json.dumps(details or {}, sort_keys=True), dt.datetime.now(dt.UTC).replace(tzinfo=None))
    spark.createDataFrame([row], RUN_LOG).coalesce(1).write.mode("append").parquet(log_path)
    return run_id


def committed_runs(spark: SparkSession, log_path: str) -> DataFrame:
    """All committed runs."""
    return spark.read.schema(RUN_LOG).parquet(log_path)
