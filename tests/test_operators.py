"""Tests comparing partitioned operators with brute-force reference implementations.

Block and chunk sizes are deliberately tiny, so that nearly every row lies on a boundary.
"""

import datetime
import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from skyledger.operators.components import label_components
from skyledger.operators.cubes import with_cartesian_position
from skyledger.operators.links import count_neighbours, build_spanning_edges
from skyledger.operators.medians import with_neighbour_median
from skyledger.operators.nearest import with_nearest_neighbours
from skyledger.operators.proximity import build_neighbourhoods
from skyledger.operators.reservoir import with_opening_level
from skyledger.operators.timeline import (
    explode_range,
    merge_date_ranges,
    find_run_segments,
    with_adjacent_rows,
)
from skyledger.plans.spatial.groups import group_nearby_locations
from skyledger.plans.spatial.neighbours import nearest_neighbours
from tests.builders import day, frame, collect_sorted, setting
from tests.executed import count_joined_rows, count_shuffled_rows


def date(epoch_day: int) -> datetime.date:
    return day("1970-01-01") + datetime.timedelta(epoch_day)


@pytest.fixture(scope="module")
def series() -> dict[int, list[int]]:
    """Return sorted positions around zero for each key, from a single value to a contiguous range."""
    rng = random.Random(1)
    return {
        size: sorted(rng.sample(range(-50, 50), size))
        for size in (1, 2, 5, 10, 20, 40, 60, 80, 95, 100)
    }


def make_positions_df(series):
    return frame(
        "key int, n bigint",
        [{"key": key, "n": n} for key, values in series.items() for n in values],
    )


@pytest.mark.parametrize(
    ("width", "gap", "min_rows"), [(1, 1, 1), (7, 1, 3), (10, 3, 1), (4, 9, 1)]
)
def test_finds_runs_across_block_boundaries(series, width, gap, min_rows):
    expected = []
    for key, values in series.items():
        starts = [
            i for i, value in enumerate(values) if i == 0 or value - values[i - 1] > gap
        ]
        for start, end in itertools.pairwise([*starts, len(values)]):
            run = values[start:end]
            if len(run) >= min_rows:
                expected.append(
                    (
                        key,
                        run[0],
                        run[-1],
                        sum(run),
                        values[start - 1] if start else None,
                    )
                )

    run_condition = f"current.n - previous.n <= {gap}"
    total = F.sum("n").alias("total")
    segments_df = find_run_segments(
        make_positions_df(series),
        ["key"],
        "n",
        width,
        run_condition,
        [total],
        min_rows=min_rows,
    )
    runs_df = segments_df.groupBy("key", "run_start").agg(
        F.max("piece_end"),
        F.sum("total"),
        F.max("previous_end"),
        F.sum("piece_rows").alias("size"),
    )
    assert (
        collect_sorted(runs_df.filter(f"size >= {min_rows}"), *runs_df.columns[:-1])
        == expected
    )


def test_adds_row_number_lag_and_lead_across_block_boundaries(series):
    expected = [
        (key, position, before, after)
        for key, values in series.items()
        for position, (before, after) in enumerate(
            zip([None, *values], [*values[1:], None]), start=1
        )
    ]
    adjacent_df = with_adjacent_rows(
        make_positions_df(series), ["key"], ["n"], F.expr("floor(n / 6)")
    )
    result_df = adjacent_df.selectExpr(
        "key", "position", "previous.n AS before", "following.n AS after"
    )
    assert collect_sorted(result_df, *result_df.columns) == expected


def test_merging_ranges_preserves_date_coverage():
    rng = random.Random(2)
    keys = [key for key in range(9) for _ in range(4 * key)]
    spans = [
        (key, rng.randrange(-900, 900), rng.choice([0, 1, 30, 500])) for key in keys
    ]
    spans += [(9, -3, 2), (9, 0, 0), (9, 2, 0)]
    expected = []
    for key in range(10):
        covered = {
            start + offset
            for span_key, start, length in spans
            if span_key == key
            for offset in range(length + 1)
        }
        range_starts, range_ends = (
            sorted(n for n in covered if n + offset not in covered)
            for offset in (-1, 1)
        )
        for first, last in zip(range_starts, range_ends):
            range_count = sum(
                span_key == key and first <= start <= last
                for span_key, start, _ in spans
            )
            expected.append((key, date(first), date(last), range_count))

    rows = [
        {
            "key": k,
            "range_start": date(start),
            "range_end": date(start + n),
            "ranges": 1,
        }
        for k, start, n in spans
    ]
    merged_df = merge_date_ranges(
        frame("key int, range_start date, range_end date, ranges int", rows),
        ["key"],
        ["ranges"],
    )
    assert collect_sorted(merged_df, *merged_df.columns) == expected


def test_explode_range_emits_each_value_once():
    bounds_df = frame(
        "low int, high int",
        [{"low": -2, "high": 7}, {"low": 9, "high": 9}, {"low": 12, "high": 11}],
    )
    assert collect_sorted(
        explode_range(bounds_df, "n", "low", "high", chunk=3), "n"
    ) == [(n,) for n in [*range(-2, 8), 9]]


def test_opening_level_matches_clamped_running_sum(series):
    rng = random.Random(3)
    rows, expected = [], []
    for key, values in series.items():
        level = 4
        for n in values:
            change = rng.choice([-12, -3, -1, -0.5, 0, 0.5, 1, 3, 12])
            rows.append({"key": key, "date": date(n), "change": change})
            expected.append((key, date(n), level))
            level = min(max(level + change, 0), 10)
    changes_df = frame("key int, date date, change double", rows)
    levels_df = with_opening_level(changes_df, ["key"], "change", 4, 10, block_days=5)
    assert collect_sorted(levels_df, "key", "date", "opening") == expected


def test_finds_connected_components_with_few_edges_per_task():
    nodes = random.Random(4).sample(range(-(10**12), 10**12), 420)
    chain = nodes[:200]
    star = nodes[200:300]
    sorted_chain = sorted(nodes[300:400])
    isolated = nodes[400:]
    pairs = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *itertools.pairwise(sorted_chain),
    ]
    edges_df = frame(
        "source bigint, target bigint",
        [{"source": a, "target": b} for a, b in pairs * 2],
    )
    labelled_df = label_components(
        frame("id bigint", [{"id": n} for n in nodes]), "id", edges_df, task_edges=20
    )
    groups = (
        labelled_df.groupBy("component")
        .agg(F.collect_list("id").alias("ids"))
        .collect()
    )
    expected = [chain, star, sorted_chain, *([node] for node in isolated)]
    assert sorted(sorted(group.ids) for group in groups) == sorted(
        map(sorted, expected)
    )


def great_circle_km(origin: dict, target: dict) -> float:
    def to_unit_vector(location):
        lat = math.radians(location["latitude"])
        lon = math.radians(location["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(origin), to_unit_vector(target)) / 2)
    )


def random_locations(count: int, spreads: list[float]) -> list[dict]:
    """Generate locations around a point on the antimeridian, each within one of the ``spreads`` in degrees."""
    rng = random.Random(5)
    return [
        {
            "location_id": location_id,
            "latitude": 60 + rng.uniform(-spread, spread),
            "longitude": rng.uniform(-spread, spread) % 360 - 180,
        }
        for location_id, spread in enumerate(rng.choices(spreads, k=count))
    ]


def test_neighbourhood_cells_contain_exactly_the_locations_within_radius():
    locations = random_locations(400, [0, 1e-4, 0.02, 0.1, 0.3])
    reach_df, members_df = build_neighbourhoods(frame("locations", locations), 5)
    pairs_df = reach_df.join(
        members_df.withColumnRenamed("location_id", "other"), "cell"
    )
    assert collect_sorted(pairs_df, "location_id", "other") == [
        (origin["location_id"], target["location_id"])
        for origin, target in itertools.product(locations, locations)
        if great_circle_km(origin, target) <= 5
    ]


def test_dense_neighbourhoods_do_not_materialise_all_pairs():
    reach_df = build_neighbourhoods(
        frame("locations", random_locations(3000, [0.005])), 5
    ).reach
    assert reach_df.count() <= 8 * 3000
    assert reach_df.agg(F.sum("size")).first()[0] == 3000**2


@pytest.mark.parametrize("divisors", [[1, 70], [5000]])
def test_neighbour_medians_are_exact_regardless_of_value_spacing(divisors):
    rng = random.Random(6)
    locations = random_locations(150, [0, 0.02, 0.1, 0.4])
    rows = [
        location
        | {"date": date(epoch_day), "value": rng.randint(-9, 9) / rng.choice(divisors)}
        for location in locations
        for epoch_day in (0, 1, 40)
        if rng.random() < 0.7
    ]
    expected = []
    for row in rows:
        nearby = [
            o["value"]
            for o in rows
            if o is not row
            and o["date"] == row["date"]
            and great_circle_km(row, o) <= 5
        ]
        expected += (
            [(row["location_id"], row["date"], len(nearby), statistics.median(nearby))]
            if nearby
            else []
        )

    values_df = frame("location_id bigint, date date, value double", rows)
    result_df = with_neighbour_median(
        values_df, "value", build_neighbourhoods(frame("locations", locations), 5)
    )
    assert (
        collect_sorted(
            result_df, "location_id", "date", "neighbours", "neighbour_median"
        )
        == expected
    )


def test_list_and_count_based_medians_agree_on_edge_cases():
    locations = random_locations(40, [0, 0.02, 0.1])
    locations += [
        locations[0],
        locations[1] | {"location_id": None},
        locations[2] | {"location_id": 4},
        {"location_id": 99},
    ]
    edge_values = itertools.cycle([1.5, -2.0, math.inf, 1.5, -math.inf, 1e300, 7.25])
    rows = [
        location | {"date": dt, "value": next(edge_values)}
        for location in locations
        for dt in (date(0), date(40), None)
    ]
    rows += [location | {"date": date(1), "value": -0.0} for location in locations[::2]]
    values_df = frame("location_id bigint, date date, value double", rows + rows[:5])
    neighbourhoods = build_neighbourhoods(frame("locations", locations), 5)
    count_based, mixed, list_based = (
        sorted(
            map(
                repr,
                with_neighbour_median(
                    values_df, "value", neighbourhoods, limit
                ).collect(),
            )
        )
        for limit in (0, 10, 1000)
    )
    assert count_based and count_based == mixed == list_based
    assert with_neighbour_median(values_df.limit(0), "value", neighbourhoods).isEmpty()


def test_median_shuffle_volume_is_bounded_for_small_neighbourhoods():
    locations = [
        {"location_id": n, "latitude": n // 3, "longitude": 8 + n % 3 / 100}
        for n in range(12)
    ]
    rows = [
        location | {"date": date(n), "value": n / 7}
        for location in locations
        for n in range(400)
    ]
    values_df = frame("location_id bigint, date date, value double", rows)
    neighbourhoods = build_neighbourhoods(frame("locations", locations), 5)
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert count_shuffled_rows(
            with_neighbour_median, values_df, "value", neighbourhoods
        ) < 7 * len(rows)


def test_nearest_neighbours_are_exact_at_every_density():
    locations = random_locations(400, [0, 1e-6, 1e-5, 1e-4, 0.01, 0.3, 8])
    expected = []
    for origin in locations:
        distances = {
            target["location_id"]: great_circle_km(origin, target)
            for target in locations
            if target is not origin
        }
        nearby = sorted(
            (round(km * 1000), other_id)
            for other_id, km in distances.items()
            if km <= 50
        )
        expected += [
            (origin["location_id"], rank, other_id)
            for rank, (_, other_id) in enumerate(nearby[:3], start=1)
        ]
    result_df = nearest_neighbours(frame("locations", locations))
    assert (
        collect_sorted(result_df, "location_id", "neighbour_rank", "neighbour_id")
        == expected
    )
    short_lists_df = with_nearest_neighbours(
        with_cartesian_position(frame("locations", locations)), 3, 50, listed=4
    )
    ranked_df = short_lists_df.selectExpr(
        "location_id", "posexplode(nearest.id)"
    ).withColumn("pos", F.col("pos") + 1)
    assert collect_sorted(ranked_df, *ranked_df.columns) == expected


def test_groups_and_link_counts_match_brute_force():
    locations = random_locations(500, [0, 1e-4, 0.05, 0.6, 0.6, 0.9])
    adjacency = [
        {
            target["location_id"]
            for target in locations
            if great_circle_km(origin, target) <= 5
        }
        for origin in locations
    ]
    labels = list(range(len(locations)))
    while labels != (
        next_labels := [
            min(labels[other_id] for other_id in neighbours) for neighbours in adjacency
        ]
    ):
        labels = next_labels
    result_df = group_nearby_locations(frame("locations", locations))
    assert len(set(labels)) > 20
    assert collect_sorted(result_df, "location_id", "group_id", "links") == [
        (location_id, label, len(neighbours) - 1)
        for location_id, (label, neighbours) in enumerate(zip(labels, adjacency))
    ]


def medians_of_one_day(locations):
    values_df = locations.selectExpr(
        "location_id",
        "DATE '2025-01-01' AS date",
        "hash(location_id) % 300 / 100 AS value",
    )
    return with_neighbour_median(
        values_df, "value", build_neighbourhoods(locations, 50)
    )


@pytest.mark.parametrize(
    "spread", [0.5, 5e-5], ids=["over a degree", "inside 11 metres"]
)
@pytest.mark.parametrize(
    ("job", "growth"),
    [
        (nearest_neighbours, 7),
        (
            lambda locations: build_spanning_edges(
                with_cartesian_position(locations), "location_id", 30
            ),
            5,
        ),
        (
            lambda locations: count_neighbours(with_cartesian_position(locations), 30),
            10,
        ),
        (medians_of_one_day, 10),
    ],
    ids=["nearest", "spanning links", "link counts", "medians"],
)
def test_join_output_grows_subquadratically_with_location_count(job, growth, spread):
    baseline, scaled = (
        count_joined_rows(job, frame("locations", random_locations(count, [spread])))
        for count in (1000, 4000)
    )
    assert scaled <= growth * baseline
