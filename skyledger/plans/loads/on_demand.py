"""Process new requests end to end: fetch, summarise and save."""

from pyspark.sql import DataFrame

from skyledger.functions.times import DayBasis
from skyledger.plans.ingest.fetch import fetch
from skyledger.plans.loads.refresh import (
    WeatherTable,
    day_exports,
    save_by_choice,
    take_in,
)
from skyledger.sinks.quarantine import Quarantine
from skyledger.sinks.table import day_table
from skyledger.sources.service import LandingZone, Service


def process_requests(
    requests: DataFrame,
    service: Service,
    output: str,
    table: WeatherTable | None = None,
    basis: DayBasis = DayBasis.UTC,
) -> DataFrame:
    """Fetch each request, write its daily rows to the requested sink, and return unfulfilled requests with a ``reason``.

    Writes the ``landing``, ``quarantine`` and ``exports`` directories under ``output``, plus ``weather``
    unless ``table`` is given. Rerunning the same requests makes no new service calls.
    """
    spark = requests.sparkSession
    landing = LandingZone(spark, f"{output}/landing")
    quarantine = Quarantine(spark, f"{output}/quarantine")
    fetch(requests, service, landing)
    days = take_in(
        requests,
        landing.read().join(requests, "request_id", "left_semi"),
        quarantine,
        basis,
    )
    save_by_choice(
        days,
        day_exports(spark, f"{output}/exports"),
        table or day_table(spark, f"{output}/weather"),
    )
    return quarantine.reasons().join(requests, "request_id", "left_semi")
