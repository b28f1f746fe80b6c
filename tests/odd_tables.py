"""Small synthetic input tables that cover edge cases missing from the sample data.

They include series spanning many time buckets, pre-1970 dates, polar coordinates, dense location
clusters, ties of every kind, NaN values in the stored table and unusual export file names.
"""

import datetime
import json
import random

from skyledger.schema import HOURLY_VARIABLES, NUMERIC_COLUMNS, REQUIRED_VARIABLES
from tests.builders import DAY, HOUR, NAN, at, content, day, epoch, request, response

EXPORT_NAMES = [
    None,
    "",
    "a.csv",
    "A.csv",
    " a.csv",
    "../up",
    "x/y=z%",
    'quo"te,\nline',
    "погода.csv",
    "n" * 400,
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    readings, sun_rows = _make_polls(rng)
    requests, responses = _make_calls(rng)
    locations = _make_locations(rng)
    return {
        "locations": locations,
        "forecast_requests": requests,
        "forecast_responses": responses,
        "hourly_readings": readings,
        "daily_sun": sun_rows,
        "stored_weather": _make_stored_days(
            rng, [row["location_id"] for row in locations]
        ),
        "variable_limits": [
            {
                "variable_name": "temperature_2m",
                "unit": "°F",
                "min_valid": 25.0,
                "max_valid": 60.0,
            },
            {
                "variable_name": "rain",
                "unit": "inch",
                "min_valid": 0.0,
                "max_valid": None,
            },
            {
                "variable_name": "weather_code",
                "unit": "code",
                "min_valid": None,
                "max_valid": 60.5,
            },
            {
                "variable_name": "Showers",
                "unit": "inch",
                "min_valid": 5.0,
                "max_valid": 6.0,
            },
            {
                "variable_name": "snowfall",
                "unit": "inch",
                "min_valid": 30.0,
                "max_valid": 10.0,
            },
        ],
    }


def _maybe_missing(
    rng: random.Random, value: float, missing_rate: float = 0.04
) -> float | None:
    return rng.choice([None, NAN]) if rng.random() < missing_rate else value


def _make_locations(rng: random.Random) -> list[dict]:
    coordinates = [
        (90.0, 0.0),
        (90.0, 77.0),
        (89.9, -170.0),
        (89.8, 10.0),
        (-90.0, 180.0),
        (-89.7, 3.0),
    ]
    coordinates += [(10.0, 180.0), (10.0, -180.0), (10.01, 179.99), (10.2, -179.8)]
    coordinates += [
        (None, 5.0),
        (5.0, None),
        (NAN, 5.0),
        (90.1, 0.0),
        (10.0, 180.1),
        (-40.0, 0.0),
    ]
    coordinates += [(47.0, 8.0)] * 9
    coordinates += [(0.0, 20 + 0.04 * step) for step in range(15)]
    coordinates += [
        (47 + rng.gauss(0, 0.25), 8 + rng.gauss(0, 0.35)) for _ in range(90)
    ]
    coordinates += [
        (47.1 + rng.gauss(0, 2e-5), 8.1 + rng.gauss(0, 2e-5)) for _ in range(20)
    ]
    rng.shuffle(coordinates)
    return [
        {
            "location_id": location_id,
            "location_name": rng.choice([None, "", ' "Ober, Au" ', "霧"]),
            "district": rng.choice([None, "", "all", "North", "north", "North "]),
            "latitude": latitude,
            "longitude": longitude,
            "elevation": _maybe_missing(rng, rng.uniform(-5, 900), 0.2),
        }
        for location_id, (latitude, longitude) in enumerate(coordinates, start=-2)
    ]


def _make_stored_days(rng: random.Random, location_ids: list[int]) -> list[dict]:
    date_ranges = {
        location_id: (day("2024-12-20"), 14)
        for location_id in [*location_ids[5:], 9999]
    }
    date_ranges |= {
        1: (day("2022-12-01"), 830),
        2: (day("1969-11-01"), 120),
        3: (day("2024-01-01"), 366),
    }
    rows = []
    for location_id, (start_date, num_days) in date_ranges.items():
        is_always_dry = location_id == 3
        for date in (
            start_date + datetime.timedelta(day_offset)
            for day_offset in range(num_days)
        ):
            if not is_always_dry and rng.random() < 0.06:
                continue
            row = {
                name: _maybe_missing(rng, rng.randint(-12, 40) / 2)
                for name in NUMERIC_COLUMNS
            }
            for name, wet_rate in (
                ("total_rain_24h", 0.3),
                ("total_showers_24h", 0.03),
                ("total_snowfall_24h", 0.01),
            ):
                amount = (
                    rng.choice([0.99, 1.0, 2.2, 3.3])
                    if rng.random() < wet_rate
                    else 0.0
                )
                row[name] = 0.0 if is_always_dry else _maybe_missing(rng, amount, 0.01)
            sunrise = at(f"{date} 02:30:00.75")
            sun_times = {
                "sunrise_iso": rng.choice([sunrise, None]),
                "sunset_iso": sunrise + datetime.timedelta(hours=7),
            }
            rows.append({"location_id": location_id, "date": date, **row, **sun_times})
    return rows


def _make_hour_values(rng: random.Random) -> dict:
    values = {name: rng.randint(0, 400) / 10 for name in HOURLY_VARIABLES}
    values |= {
        "temperature_2m": rng.choices([32.0, 33.5, 24.0, 43.5, 90.0], [8, 20, 1, 1, 1])[
            0
        ],
        "wind_speed_10m": rng.choice([-1.0, 0.0, 5.0, 9.0, 20.0]),
        "wind_direction_10m": rng.choice(
            [-1.0, 0.0, 22.5, 180.0, 337.4, 337.5, 360.0, 361.0]
        ),
        "rain": rng.choices([0.0, 0.3, -0.1], [20, 2, 1])[0],
        "showers": rng.choices([0.0, 0.02], [30, 1])[0],
        "evapotranspiration": rng.choice([-0.01, 0.0, 0.08]),
    }
    return {
        name: _maybe_missing(rng, value, 0.02) for name, value in values.items()
    } | {"weather_code": rng.choice([None, 0, 3, 61])}


def _make_polls(rng: random.Random) -> tuple[list[dict], list[dict]]:
    readings, sun_rows = [], []
    fetch_ids = iter(rng.sample(range(-100_000, 200_000), 200))
    utc_offsets = {
        1: [0],
        2: [7 * HOUR],
        3: [-5 * HOUR, -4 * HOUR],
        4: [19800],
        5: [0, 1800, None],
        -6: [-12 * HOUR],
    }
    for location_id, offsets in utc_offsets.items():
        start_epoch = epoch("1969-12-20" if location_id < 0 else "2024-11-25")
        for _ in range(16):
            poll_day = start_epoch + rng.randrange(0, 42, 2) * DAY
            fetch_epoch = poll_day + rng.choice([0, 0, 6 * HOUR, 6 * HOUR + 0.5])
            offset = rng.choice(offsets)
            poll = {
                "location_id": location_id,
                "fetch_id": next(fetch_ids),
                "fetched_at": datetime.datetime.fromtimestamp(
                    fetch_epoch, datetime.UTC
                ),
                "utc_offset_seconds": offset,
            }
            for midnight in range(
                poll_day - 2 * DAY - (offset or 0),
                poll_day + 4 * DAY - (offset or 0),
                DAY,
            ):
                bounds = (midnight + 7 * HOUR, midnight + 17 * HOUR)
                edge_case_bounds = [
                    (None, None),
                    (None, bounds[1]),
                    (0, bounds[1]),
                    bounds[::-1],
                ]
                sunrise, sunset = (
                    rng.choice(edge_case_bounds) if rng.random() < 0.2 else bounds
                )
                duration = _maybe_missing(
                    rng, rng.choice([36000.0, 36600.0, 36601.0, 0.0, 86400.0])
                )
                if rng.random() < 0.9:
                    sun_rows.append(
                        poll
                        | {
                            "time": midnight,
                            "sunrise": sunrise,
                            "sunset": sunset,
                            "daylight_duration": duration,
                        }
                    )
                hours = [
                    midnight + hour * HOUR for hour in range(24) if rng.random() < 0.99
                ]
                if rng.random() < 0.9:
                    readings += [
                        poll | {"time": time} | _make_hour_values(rng) for time in hours
                    ]

    # Simulate a sensor stuck at one value for ten weeks, within an even longer rain event.
    for hour in range(24 * 140):
        if hour < 24 * 70 or hour % 6 == 0:
            poll = {
                "location_id": 7,
                "fetch_id": 300_000 + hour % 5,
                "fetched_at": at("2024-12-21"),
            }
            readings.append(
                poll
                | {
                    "time": epoch("2024-08-01") + hour * HOUR,
                    "temperature_2m": 40.0,
                    "rain": 0.01,
                }
            )
    readings += rng.sample(readings, 800) + readings[:1] * 500
    sun_rows += rng.sample(sun_rows, 60)
    rng.shuffle(readings)
    return readings, sun_rows


def _make_calls(rng: random.Random) -> tuple[list[dict], list[dict]]:
    overrides = [
        {"start_date": "2024-02-30"},
        {"start_date": "2024-12-01\n"},
        {"start_date": "0000-12-01"},
        {"end_date": None},
        {"end_date": "２０２４-12-01"},
        {"end_date": "2020-1-1"},
        {"temperature_unit": None},
        {"timeformat": ""},
        {"timeformat": None, "daily": None, "hourly": []},
        {"daily": [None, " a,b", None], "hourly": [None]},
        {"start_date": "2021-3-1", "end_date": "2024-3-1"},
        {"start_date": "2022-6-1", "end_date": "2022-6-2"},
    ]
    requests, responses = [], []
    response_ids = iter(rng.sample(range(1000), 200))
    for request_id in range(50):
        start_date = day("2024-12-18") + datetime.timedelta(rng.randrange(20))
        num_days = rng.randint(1, 3)
        settings = {
            "location_id": (
                1 if request_id < len(overrides) else rng.choice([1, 1, 4, 777])
            ),
            "submitted_at": at("2024-11-01 00:00:00.9"),
            "start_date": str(start_date),
            "end_date": str(start_date + datetime.timedelta(num_days - 1)),
            "save_choice": rng.choice(["0", "1", "1", "2", "3", "3", "3", " 1", None]),
            "csv_name": EXPORT_NAMES[request_id % len(EXPORT_NAMES)],
        }
        requests.append(
            request(
                request_id,
                **settings
                | (overrides[request_id] if request_id < len(overrides) else {}),
            )
        )
        for _ in range(rng.choice([0, 1, 2, 3])):
            metadata = {
                "request_id": request_id if rng.random() < 0.95 else 555,
                "fetched_at": at(
                    rng.choice(
                        [
                            "2024-11-30 23:59:59.5",
                            "2024-12-10",
                            "2024-12-10",
                            "2025-01-01",
                        ]
                    )
                ),
                "http_status": rng.choices(
                    [200, 304, 400, 429, None], [20, 1, 1, 1, 1]
                )[0],
                "elapsed_ms": rng.choice([None, 20, 900]),
            }
            responses.append(
                response(
                    next(response_ids),
                    _make_body(rng, start_date, num_days),
                    **metadata,
                )
            )
    return requests, responses + rng.sample(responses, 15)


def _make_body(
    rng: random.Random, start_date: datetime.date, requested_days: int
) -> str | None:
    num_days = rng.choices([requested_days + 2, 2, 0], [10, 2, 1])[0]
    body = content(
        str(start_date - datetime.timedelta(1)),
        num_days,
        offset=rng.choice([0, 7 * HOUR, -5 * HOUR, 19800]),
    )
    hourly = body["hourly"]
    for name in REQUIRED_VARIABLES:
        hourly[name] = [
            rng.choice([None, 3, rng.randint(0, 900) / 10]) for _ in hourly["time"]
        ]
    body["hourly_units"] = rng.choice(
        [{"rain": "inch"}, {"rain": "Inch", "time": 5}, None]
    )
    mutations = [
        lambda: hourly.update(
            weather_code=[3] * len(hourly["time"]), ölçüm=["x"] * len(hourly["time"])
        ),
        lambda: hourly.update(
            wind_direction_10m=["n/a", 90] * (len(hourly["time"]) // 2), note="text"
        ),
        lambda: hourly.update({name: values[::-1] for name, values in hourly.items()}),
        lambda: hourly.update(rain=hourly["rain"][1:]),
        lambda: hourly.update(rain=["1.5"] * len(hourly["time"])),
        lambda: hourly.update(time=hourly["time"][:1] * len(hourly["time"])),
        lambda: hourly.update(rain=None),
        lambda: body.pop("daily"),
        lambda: body.pop("utc_offset_seconds"),
    ]
    if rng.random() < 0.45:
        rng.choice(mutations)()
    text = json.dumps(body, indent=rng.choice([None, 1]), ensure_ascii=False)
    return rng.choices([text, text[:-1], text + " x", "", None], [30, 1, 1, 1, 1])[0]
