"""Quarantine tables for invalid requests and responses, with the rejection reason for each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_to_utc_date
from skyledger.sinks.table import KeyedTable
from skyledger.sources.tables import SCHEMAS


class Quarantine:
    """The ``requests`` and ``responses`` tables under one directory. Both are keyed, so reruns are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self.requests = _open_quarantine_table(
            spark, f"{path}/requests", "forecast_requests", "request_id", "submitted_at"
        )
        self.responses = _open_quarantine_table(
            spark,
            f"{path}/responses",
            "forecast_responses",
            "response_id",
            "fetched_at",
        )

    def reasons(self) -> DataFrame:
        """Return the ``request_id`` and ``reason`` of every quarantined record."""
        requests, responses = (
            table.read().select("request_id", "reason")
            for table in (self.requests, self.responses)
        )
        return requests.union(responses)


def _open_quarantine_table(
    spark: SparkSession, path: str, source: str, key: str, time_col: str
) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        f"{SCHEMAS[source]}, reason string",
        [key],
        F.trunc(timestamp_to_utc_date(time_col), "month"),
    )
