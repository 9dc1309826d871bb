"""Helpers for inspecting physical plans, counting calls in tasks, and temporarily overriding session settings."""

import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FileCounter:
    """A file-backed counter. An accumulator would miss calls to a model cached on the worker by an earlier task."""

    path: Path

    def add(self, count: int) -> None:
        with self.path.open("ab") as counter_file:
            counter_file.write(bytes(count))

    @property
    def value(self) -> int:
        return self.path.stat().st_size


def get_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final adaptive query execution (AQE) plan."""
    df.collect()
    return get_plan(df).partition("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stages_of(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the status store data of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setJobGroup(job_group, "inspected")
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += map(store.lastStageAttempt, stage_ids)
