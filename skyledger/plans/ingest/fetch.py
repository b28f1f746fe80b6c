"""Fetch requested date ranges and report the outcome of each request."""

import logging
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import DAY
from skyledger.schema import RESPONSE_COLUMNS
from skyledger.sinks.files import list_folder, literal
from skyledger.sources.payloads import (
    call_failed,
    decode_responses,
    with_rejection_reason,
)
from skyledger.sources.requests import (
    accepted_requests,
    padded_range,
    build_service_calls,
)
from skyledger.sources.service import LandingZone, RecordedService, Service
from skyledger.sources.tables import load_tables
from skyledger.workspace import new_workspace_path, pinned

_LOG = logging.getLogger(__name__)

# An interruption loses at most one batch of calls. Recorded responses are cheap to replay, so their batches can be large.
FETCH_BATCH_SIZE = 10_000
_RECORDED_FETCH_BATCH_SIZE = 50_000_000


def fetch(
    requests: DataFrame,
    service: Service,
    landing: LandingZone,
    retry_failed: bool = False,
    wave_calls: int = FETCH_BATCH_SIZE,
) -> None:
    """Call the service once for each accepted request not yet attempted, and write the results to the landing zone.

    Failed calls are also recorded and do not block other calls. With ``retry_failed``, every request without a
    usable body is retried once, regardless of status. Responses are written in batches of about ``wave_calls``
    calls, and a restart skips completed batches.
    """
    calls = _get_pending_calls(requests, landing)
    for batch_name in _fetch_in_batches(
        calls if retry_failed else calls.filter("attempt = 1"),
        service,
        landing,
        wave_calls,
    ):
        _LOG.info("landed %s", batch_name)


def fetch_with_retries(
    requests: DataFrame,
    service: Service,
    landing: LandingZone,
    max_attempts: int = 5,
    wave_calls: int = FETCH_BATCH_SIZE,
) -> Iterator[str]:
    """Fetch each accepted request until it has a usable body or ``max_attempts`` responses, yielding after each batch.

    All progress is stored in the landing zone, so the job can resume after an interruption at any point.
    """
    for attempt in range(1, max_attempts + 1):
        yield from _fetch_in_batches(
            _get_pending_calls(requests, landing).filter(f"attempt = {attempt}"),
            service,
            landing,
            wave_calls,
        )


def _get_pending_calls(requests: DataFrame, landing: LandingZone) -> DataFrame:
    """Return the service calls for accepted requests with no usable body yet, each with its ``attempt`` number."""
    if landing.is_empty():
        return build_service_calls(requests).withColumn("attempt", F.lit(1))
    is_usable = (F.isnull("reason") & ~call_failed()).alias("usable")
    responses = (
        landing.read_with_reasons()
        .select("request_id", "response_id", is_usable)
        .distinct()
    )
    prior_attempts = responses.groupBy("request_id").agg(
        F.expr("count(*) AS answers"), F.expr("max(usable) AS served")
    )
    calls = (
        build_service_calls(requests)
        .join(prior_attempts, "request_id", "left")
        .filter("served IS NOT TRUE")
    )
    return calls.withColumn("attempt", F.expr("int(coalesce(answers, 0) + 1)")).drop(
        "answers", "served"
    )


def _fetch_in_batches(
    calls: DataFrame, service: Service, landing: LandingZone, wave_calls: int
) -> Iterator[str]:
    """Stage the calls as Parquet partitioned by batch, then fetch and write one batch at a time."""
    landing.create_if_absent()
    spark = calls.sparkSession
    call_count = calls.count()
    if not call_count:
        return
    staging_path = new_workspace_path(spark, "calls")
    batched_calls = calls.withColumn(
        "wave",
        F.expr(f"pmod(xxhash64(request_id), {math.ceil(call_count / wave_calls)})"),
    )
    batched_calls.hint("rebalance", "wave").write.parquet(
        staging_path, partitionBy="wave"
    )
    for batch_name in list_folder(spark, staging_path):
        if batch_name.startswith("wave="):
            responses = service(
                spark.read.schema(calls.schema).parquet(
                    literal(f"{staging_path}/{batch_name}")
                )
            )
            landing.append(with_rejection_reason(responses.select(*RESPONSE_COLUMNS)))
            yield batch_name


def summarise_fetch_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the date range, outcome, body size and body SHA-256 hash of every landed call."""
    calls = responses.withColumn(
        "body", F.expr("if(http_status < 400, body, NULL)")
    ).selectExpr(
        "request_id",
        "http_status",
        """CASE WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status >= 400 THEN 'http_error'
                ELSE 'landed' END AS outcome""",
        "bigint(octet_length(body)) AS body_bytes",
        "sha2(body, 256) AS body_sha256",
    )
    ranges = accepted_requests(requests).withColumns(
        padded_range("start_day", "end_day")
    )
    return ranges.select("request_id", "location_id", "load_start", "load_end").join(
        calls, "request_id"
    )


def forecast_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every accepted request from the recorded responses and report the outcomes."""
    requests, recorded_responses = load_tables(
        spark, data_dir, "forecast_requests", "forecast_responses"
    )
    landing = LandingZone(spark, new_workspace_path(spark, "landing"))
    fetch(
        requests,
        RecordedService(recorded_responses),
        landing,
        wave_calls=_RECORDED_FETCH_BATCH_SIZE,
    )
    return summarise_fetch_outcomes(requests, landing.read())


def summarise_recovery_outcomes(requests: DataFrame, landing: LandingZone) -> DataFrame:
    """Return the attempt count, malformed body count and latest outcome for each accepted request."""
    responses = landing.read_with_reasons().withColumn(
        "body", F.expr("if(reason IS NULL, sha2(body, 256), NULL)")
    )
    attempts = responses.distinct().groupBy("request_id")
    attempts = attempts.agg(
        F.expr("int(count(*)) AS attempts"),
        F.expr("int(count_if(reason <> 'http_error')) AS broken_bodies"),
        F.expr("max(struct(fetched_at, response_id, reason, body)) AS last"),
    )
    request_attempts = (
        accepted_requests(requests)
        .join(attempts, "request_id", "left")
        .fillna(0, ["attempts", "broken_bodies"])
    )
    return request_attempts.selectExpr(
        "request_id",
        "location_id",
        "attempts",
        "broken_bodies",
        "CASE WHEN attempts = 0 THEN 'unanswered' WHEN last.reason IS NULL THEN 'usable' ELSE 'failed' END AS outcome",
        "last.response_id",
        "last.reason",
        "last.body AS body_sha256",
    )


def fetch_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fetch every request from the recorded responses with retries, simulating an interruption and a restart."""
    requests, recorded_responses = load_tables(
        spark, data_dir, "forecast_requests", "forecast_responses"
    )
    output = output or new_workspace_path(spark, "landing")

    def start_fetch() -> Iterator[str]:
        service = RecordedService(recorded_responses, times_out=False)
        return fetch_with_retries(
            requests,
            service,
            LandingZone(spark, output),
            wave_calls=_RECORDED_FETCH_BATCH_SIZE,
        )

    next(start_fetch(), None)
    for batch_name in start_fetch():
        _LOG.info("landed %s", batch_name)
    return summarise_recovery_outcomes(requests, LandingZone(spark, output))


def summarise_fulfilment(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the call count, usable response count, days delivered and wait time for each accepted request."""
    epoch_day_exprs = [
        f"transform({series}['time'], time -> floor(time / {DAY}))"
        for series in ("hourly", "daily")
    ]
    decoded = decode_responses(responses).selectExpr(
        "response_id",
        "request_id",
        "if(reason IS NULL, unix_seconds(fetched_at), NULL) AS answered_at",
        f"array_intersect({', '.join(epoch_day_exprs)}) AS days",
    )
    distinct_responses = pinned(decoded.distinct())
    accepted = accepted_requests(requests)
    call_stats = distinct_responses.groupBy("request_id").agg(
        F.expr("count(*) AS calls"),
        F.expr("count(answered_at) AS runs"),
        F.expr("min(answered_at) AS answered_at"),
    )
    delivered_counts = (
        distinct_responses.selectExpr("request_id", "explode(days) AS day")
        .distinct()
        .join(accepted, "request_id")
        .filter("day BETWEEN unix_date(start_day) AND unix_date(end_day)")
        .groupBy("request_id")
        .agg(F.expr("int(count(*)) AS days_delivered"))
    )
    return (
        accepted.join(call_stats, "request_id", "left")
        .join(delivered_counts, "request_id", "left")
        .fillna(0, ["calls", "runs", "days_delivered"])
        .withColumn("days_requested", F.datediff("end_day", "start_day") + 1)
        .selectExpr(
            "request_id",
            "location_id",
            "calls",
            "runs",
            "days_requested",
            "days_delivered",
            """CASE WHEN calls = 0 THEN 'unanswered'
                    WHEN runs = 0 THEN 'failed'
                    WHEN days_delivered = days_requested THEN 'complete'
                    ELSE 'partial' END AS status""",
            "answered_at - unix_seconds(submitted_at) AS wait_seconds",
        )
    )


def request_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness and latency for each accepted request."""
    return summarise_fulfilment(
        *load_tables(spark, data_dir, "forecast_requests", "forecast_responses")
    )
