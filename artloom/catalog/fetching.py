"""Fetch a table of URLs and incrementally write one outcome row per request to a folder."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from urllib import request
from urllib.error import HTTPError
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from artloom.operators.tasks import (
    Loader,
    arrow_schema,
    attempt,
    map_batches,
    per_worker,
    iter_records,
    to_batches,
)
from artloom.sources.paths import arrow_path, qualify_path
from artloom.sources.tables import split_by_files, materialize

OUTCOME_SCHEMA = (
    "status string, http_code int, error string, content binary, modified_at timestamp"
)
FEWEST_UNITS_PER_TASK, MOST_UNITS_PER_TASK = 8, 64

# Takes a URL and a timeout in seconds; returns the HTTP status and the body, or raises.
Fetcher = Callable[[str, float], tuple[int, bytes | None]]


@dataclass(frozen=True)
class FetchLimits:
    """Limits on the load that a session puts on the image server.

    At most ``concurrency`` requests are in flight at a time. Outcomes are committed in units of up to about
    ``unit_images`` rows, so an interrupted session of any size loses at most one unit per in-flight request.
    """

    concurrency: int = 8
    timeout_seconds: float = 15.0
    unit_images: int = 256


def http_fetcher() -> Fetcher:
    """Return an HTTP(S) fetcher. It rejects other schemes, so a catalog entry cannot make a task read local files."""

    def fetch(url: str, timeout: float) -> tuple[int, bytes | None]:
        if not url.lower().startswith(("http://", "https://")):
            raise ValueError("not an HTTP address")
        try:
            with request.urlopen(url, timeout=timeout) as response:
                return response.status, response.read()
        except HTTPError as exc:
            return exc.code, None

    return fetch


def fetch_urls(
    requests: DataFrame,
    folder: str,
    load_fetcher: Loader[Fetcher],
    limits: FetchLimits = FetchLimits(),
) -> None:
    """Request each row's ``url`` once and write the row plus ``OUTCOME_SCHEMA`` columns to the Parquet table ``folder``.

    HTTP 200 is a SUCCESS and the only outcome with content; any other code is a FAILURE, and an exception is an ERROR.
    Each unit is written to a temporary file and renamed on completion, so a retried task skips committed units.
    Tasks handle a bounded number of units and run in waves of ``concurrency``, so the task count grows with the input.
    Requests are materialized and counted in one pass, in files much smaller than a wave; each wave reads only its own.
    """
    spark = requests.sparkSession
    get_fetcher = per_worker(load_fetcher)
    observation = Observation()
    min_units = limits.concurrency * FEWEST_UNITS_PER_TASK
    max_units_per_wave = limits.concurrency * MOST_UNITS_PER_TASK
    requests = requests.observe(observation, F.count("*").alias("requests"))
    requests = materialize(
        requests, "requests", file_rows=min_units * limits.unit_images
    )
    uri = qualify_path(spark, folder)
    columns = requests.columns
    output_schema = arrow_schema(
        StructType(requests.schema.fields + StructType.fromDDL(OUTCOME_SCHEMA).fields)
    )

    def fetch_url(url: str) -> tuple:
        response, error = attempt(get_fetcher(), url, limits.timeout_seconds)
        if error:
            return "ERROR", None, error, None
        return (
            ("SUCCESS", 200, None, response[1])
            if response[0] == 200
            else ("FAILURE", response[0], None, None)
        )

    def fetch_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_path(uri)
        rows = (
            row
            for batch in batches
            for row in iter_records(batch, ["unit", "url", *columns])
        )
        for unit, unit_rows in groupby(rows, lambda row: row[0]):
            path = f"{root}/unit-{unit:09d}.parquet"
            temp_path = f"{root}/.unfinished-{uuid4().hex}"
            if not filesystem.get_file_info(path).is_file:
                output_rows = (
                    (*values, *fetch_url(url), datetime.now(UTC))
                    for _, url, *values in unit_rows
                )
                with pq.ParquetWriter(temp_path, output_schema, filesystem) as writer:
                    for output_batch in to_batches(output_rows, output_schema):
                        writer.write_batch(output_batch)
                filesystem.move(temp_path, path)
            yield pa.record_batch({"unit": [unit]})

    num_units = max(
        math.ceil(observation.get["requests"] / limits.unit_images), min_units
    )
    waves = split_by_files(requests, math.ceil(num_units / max_units_per_wave))
    units_per_wave = math.ceil(num_units / len(waves))
    filesystem, root = arrow_path(uri)
    filesystem.create_dir(root)
    for wave_index, wave in enumerate(waves):
        with_units = wave.selectExpr(
            "*",
            f"{wave_index * units_per_wave} + pmod(xxhash64(filename), {units_per_wave}) AS unit",
        )
        partitioned = with_units.repartitionById(
            limits.concurrency, F.expr(f"int(unit % {units_per_wave})")
        )
        map_batches(
            partitioned.sortWithinPartitions("unit"), fetch_units, "unit bigint"
        ).collect()


def log_line() -> Column:
    """Format a fetch attempt as a download log line."""
    return F.expr("""
        concat(
            status, if(status = 'FAILURE', concat(' (HTTP ', http_code, ')'), ''),
            ': ', filename, ' | URL: ', url,
            if(status = 'ERROR', concat(' | Exception: ', error), '')
        )""")
