"""Forecast service clients and the landing zone for their raw responses."""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.revisions import RUN_ORDER, top_n_per_key
from skyledger.schema import RESPONSE_COLUMNS
from skyledger.sinks.files import list_folder, literal, resolve_hadoop_path
from skyledger.sources.requests import PARAMETERS
from skyledger.sources.tables import SCHEMAS

# A service maps each row of ``request_id``, ``attempt`` and parameters to at most one ``forecast_responses`` row.
Service = Callable[[DataFrame], DataFrame]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and body, including for HTTP errors."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpService:
    """A client that calls the live service from the executors, with at most ``connections`` concurrent calls."""

    endpoint: str
    connections: int = 8
    timeout_seconds: float = 30.0
    transport: Callable[[str, float], tuple[int, str]] = http_get

    def __call__(self, calls_df: DataFrame) -> DataFrame:
        repartitioned_df = calls_df.select("request_id", *PARAMETERS).repartition(
            self.connections, "request_id"
        )
        schema = "request_id bigint, fetched_at timestamp, http_status int, elapsed_ms int, body string"
        return repartitioned_df.mapInArrow(self._call_all, schema).withColumn(
            "response_id", _new_response_id()
        )

    def _call_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (
            pa.int64(),
            pa.timestamp("us", "UTC"),
            pa.int32(),
            pa.int32(),
            pa.string(),
        )
        schema = pa.schema(zip(RESPONSE_COLUMNS[1:], types))
        for batch in batches:
            for call in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([self._call(call)], schema)

    def _call(self, call: dict) -> dict:
        query = urllib.parse.urlencode(
            {name: call[name] for name in PARAMETERS if call[name] is not None}
        )
        url = self.endpoint + ("&" if "?" in self.endpoint else "?") + query
        start_time = time.monotonic()
        try:
            status, body = self.transport(url, self.timeout_seconds)
            response = {
                "http_status": status,
                "elapsed_ms": int((time.monotonic() - start_time) * 1000),
                "body": body,
            }
        except (OSError, http.client.HTTPException):
            response = {}
        return {
            "request_id": call["request_id"],
            "fetched_at": datetime.now(UTC),
            **response,
        }


@dataclass(frozen=True)
class RecordedService:
    """A stub service that replays a request's n-th recorded response on its n-th attempt.

    Once the recordings are exhausted, a call simulates a timeout, or returns no row if ``times_out`` is false.
    """

    recordings: DataFrame
    times_out: bool = True

    def __call__(self, calls_df: DataFrame) -> DataFrame:
        max_attempt = calls_df.agg(F.max("attempt")).first()[0] or 1
        recorded_df = self.recordings.select("request_id", *RUN_ORDER).distinct()
        ranked_df = top_n_per_key(
            recorded_df, ["request_id"], RUN_ORDER, max_attempt, "attempt"
        ).drop("fetched_at")
        return (
            calls_df.select("request_id", "attempt")
            .join(
                ranked_df,
                ["request_id", "attempt"],
                "left" if self.times_out else "inner",
            )
            .join(
                self.recordings.dropDuplicates(["request_id", "response_id"]),
                ["request_id", "response_id"],
                "left",
            )
            .withColumn("fetched_at", F.coalesce("fetched_at", F.current_timestamp()))
            .withColumn("response_id", F.coalesce("response_id", _new_response_id()))
        )


class LandingZone:
    """A folder of JSON Lines files that stores the outcome of every call with its raw, unparsed body."""

    _OPTIONS = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "mode": "FAILFAST",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark

    def create_if_absent(self) -> None:
        """Create the folder so that it can be read even if no responses are ever written."""
        file_system, path = resolve_hadoop_path(self._spark, self.path)
        file_system.mkdirs(path)

    def append(self, responses_df: DataFrame) -> None:
        """Append responses, including the rejection ``reason`` column if present."""
        reason_columns = ["reason"] if "reason" in responses_df.columns else []
        responses_df.select(*RESPONSE_COLUMNS, *reason_columns).write.options(
            **self._OPTIONS
        ).json(self.path, mode="append")

    def is_empty(self) -> bool:
        """Return whether nothing has been written to the folder yet."""
        return not list_folder(self._spark, self.path)

    def read(self) -> DataFrame:
        """Read all landed responses."""
        return self.read_with_reasons().drop("reason")

    def read_with_reasons(self) -> DataFrame:
        """Read all landed responses, including the rejection ``reason`` stored with each."""
        schema = f"{SCHEMAS['forecast_responses']}, reason string"
        return self._spark.read.options(**self._OPTIONS).json(
            literal(self.path), schema
        )

    def stream(self, files_per_batch: int = 2000) -> DataFrame:
        """Stream responses as they arrive. A backlog is split across several micro-batches."""
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, **self._OPTIONS
        )
        return reader.json(literal(self.path), SCHEMAS["forecast_responses"])


def _new_response_id() -> Column:
    return F.xxhash64("request_id", "fetched_at")
