"""Load a large backlog of responses in monthly batches, so an interruption loses at most one batch of work."""

import datetime
import logging
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_to_utc_date, month_bounds
from skyledger.operators.joins import lookup_join
from skyledger.plans.daily.ranges import Digest, newest_days
from skyledger.schema import DAY_KEY
from skyledger.sinks.quarantine import Quarantine
from skyledger.sinks.records import RecordFolder
from skyledger.sinks.table import KeyedTable, day_table
from skyledger.sources.requests import accepted_requests, rejected_requests
from skyledger.sources.tables import load_tables
from skyledger.workspace import new_workspace_path

_LOG = logging.getLogger(__name__)

LOAD_RECORD_SCHEMA = "batch_month date, responses bigint, runs bigint, rows_inserted bigint, rows_replaced bigint, table_rows bigint"


class MonthlyBatch(NamedTuple):
    """A batch of responses fetched in one UTC month, with the name of its checkpoint record."""

    name: str
    month: datetime.date
    responses: int


class BacklogLoader:
    """A resumable loader that stores all of its progress in ``checkpoint_dir``.

    Each month's counts are recorded before its upsert and committed afterwards. If the job is
    interrupted in between, the restart repeats the idempotent upsert and reuses the recorded
    counts, which can no longer be recomputed.
    """

    def __init__(
        self,
        requests: DataFrame,
        responses: DataFrame,
        table: KeyedTable,
        checkpoint_dir: str,
        quarantine: Quarantine,
    ):
        self._requests = requests
        self._responses = responses
        self._table = table
        self._quarantine = quarantine
        self._begun = RecordFolder(table.spark, f"{checkpoint_dir}/begun")
        self._done = RecordFolder(table.spark, f"{checkpoint_dir}/done")

    def steps(self) -> Iterator[datetime.date]:
        """Load pending months, oldest first, yielding each after its upsert but before its checkpoint is committed."""
        self._quarantine.requests.insert_new(rejected_requests(self._requests))
        for batch_name, month, response_count in self.open_batches():
            start, end = month_bounds(month)
            responses = self._responses.filter(
                (F.col("fetched_at") >= start) & (F.col("fetched_at") < end)
            )
            digest = Digest.of(responses).pinned()
            self._quarantine.responses.insert_new(digest.rejected())
            days = digest.requested_days(self._requests)
            if batch_name not in self._begun.names():
                counts = {
                    "responses": response_count,
                    "runs": digest.runs(self._requests).count(),
                    **self._changes(days),
                }
                self._begun.add(
                    batch_name, {"batch_month": month.isoformat(), **counts}
                )
            self._table.upsert(newest_days(days))
            yield month
            self._done.add(
                batch_name,
                {
                    **self._begun.read(batch_name),
                    "table_rows": self._table.read().count(),
                },
            )

    def run(self) -> None:
        """Load all pending batches."""
        for month in self.steps():
            _LOG.info("loaded the responses of %s", f"{month:%Y-%m}")

    def record(self) -> DataFrame:
        """Return the latest load record for each completed month."""
        latest_by_month = {
            name.partition("-upto-")[0]: name for name in self._done.names()
        }
        return self._done.frame(latest_by_month.values(), LOAD_RECORD_SCHEMA)

    def open_batches(self) -> list[MonthlyBatch]:
        """Return the pending monthly batches, oldest first.

        A batch name encodes its month and two cumulative counts: all responses, and responses to accepted
        requests. A late-arriving response or request therefore triggers a reload of its month and all later ones.
        """
        month_col = F.trunc(timestamp_to_utc_date("fetched_at"), "month").alias("month")
        calls = self._responses.select(
            "response_id", "request_id", month_col
        ).distinct()
        accepted = accepted_requests(self._requests).selectExpr(
            "request_id", "true AS accepted"
        )
        monthly_counts = (
            lookup_join(calls, accepted, ["request_id"], "left")
            .groupBy("month")
            .agg(F.count("*"), F.count("accepted"))
        )
        batches = []
        total_responses = 0
        total_accepted = 0
        for month, response_count, accepted_count in sorted(monthly_counts.collect()):
            total_responses = total_responses + response_count
            total_accepted = total_accepted + accepted_count
            batches.append(
                MonthlyBatch(
                    f"{month:%Y-%m}-upto-{total_responses:012d}-{total_accepted:012d}",
                    month,
                    response_count,
                )
            )
        completed = self._done.names()
        return [batch for batch in batches if batch.name not in completed]

    def _changes(self, days: DataFrame) -> dict[str, int]:
        """Count the rows that upserting ``days`` would insert and replace."""
        stored_keys = self._table.read_near(days).selectExpr(*DAY_KEY, "true AS stored")
        joined = (
            days.select(*DAY_KEY).distinct().join(stored_keys, list(DAY_KEY), "left")
        )
        counts = joined.selectExpr(
            "count_if(stored IS NULL) AS rows_inserted",
            "count(stored) AS rows_replaced",
        )
        return counts.first().asDict()


def range_refresh_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the backlog, simulating an interruption and a restart halfway, and return the load records.

    The interruption hits the worst case: after a month's upsert but before its checkpoint is committed.
    """
    requests, responses, stored = load_tables(
        spark, data_dir, "forecast_requests", "forecast_responses", "stored_weather"
    )
    output = output or new_workspace_path(spark, "backlog")

    def create_loader() -> BacklogLoader:
        table = day_table(spark, f"{output}/weather")
        table.create_if_absent(stored)
        return BacklogLoader(
            requests,
            responses,
            table,
            f"{output}/ledger",
            Quarantine(spark, f"{output}/quarantine"),
        )

    interrupted = create_loader()
    midpoint = len(interrupted.open_batches()) // 2
    next(islice(interrupted.steps(), midpoint, None), None)
    restarted = create_loader()
    restarted.run()
    return restarted.record()
