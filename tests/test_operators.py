"""Tests for the reusable operators against Python reference implementations on small edge-case inputs."""

import math
from datetime import datetime, timedelta
from hashlib import md5
from random import Random

import numpy as np
import pytest
from pyspark.sql.types import StructType

from fareline.operators.clipping import sigma_clip
from fareline.operators.conform import (
    conform_to_schema,
    detect_schema_drift,
    lossy_cast_conditions,
)
from fareline.operators.intervals import (
    build_activity_spans,
    daily_peak_overlap,
    merge_spans,
)
from fareline.operators.percentiles import exact_percentiles
from fareline.operators.periods import with_yoy_growth
from fareline.operators.ranking import keep_greatest, top_n_per_group
from fareline.operators.sampling import StratifiedSample
from fareline.reports.queries import route_duration_clipping
from fareline.sources.scratch import create_small_df
from tests import brute_force
from tests.comparing import assert_same_rows, collect_sorted, select


def create_grouped_df(spark, groups, value_type="bigint"):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return create_small_df(spark, rows, f"key string, x {value_type}")


def test_conform_to_schema_is_case_sensitive_and_idempotent(spark):
    target_schema = StructType.fromDDL("id double, airport_fee double, note string")
    df = create_small_df(
        spark, [("x", 1.25, 7, 0)], "note string, Airport_fee double, id int, extra int"
    )
    conformed_df = conform_to_schema(df, target_schema)
    assert conformed_df.dtypes == [
        ("id", "double"),
        ("airport_fee", "double"),
        ("note", "string"),
    ]
    assert (
        collect_sorted(conformed_df)
        == collect_sorted(conform_to_schema(conformed_df, target_schema))
        == [(7.0, None, "x")]
    )
    assert detect_schema_drift(df.schema, target_schema) == (
        ("Airport_fee", "extra"),
        ("airport_fee",),
    )
    assert conform_to_schema(df, None) is df


@pytest.mark.parametrize(
    ("source", "target", "safe", "lossy"),
    [
        ("bigint", "double", [2**53, -(2**53), None], [2**53 + 1, -(2**63)]),
        (
            "double",
            "bigint",
            [-0.0, 7.0, -(2.0**63), None],
            [1.5, math.nan, math.inf, 2.0**63],
        ),
        ("string", "double", ["1.5", None], ["n/a"]),
        ("bigint", "int", [5, None], [2**40]),
    ],
)
def test_detects_lossy_casts(spark, source, target, safe, lossy):
    df = create_grouped_df(spark, {"safe": safe, "lossy": lossy}, source)
    is_lossy = lossy_cast_conditions(df.schema, StructType.fromDDL(f"x {target}"))["x"]
    assert collect_sorted(df.filter(is_lossy), "key") == [("lossy",)] * len(lossy)


def test_keep_greatest_ranks_nulls_lowest_and_groups_null_keys(spark):
    rows = [
        (None, 1, None),
        (None, 1, "a"),
        (None, None, "z"),
        (1, None, None),
        (1, None, None),
    ]
    df = create_small_df(spark, rows, "key int, a int, b string")
    assert collect_sorted(keep_greatest(df, ["key"], ["a", "b"])) == [
        (None, 1, "a"),
        (1, None, None),
    ]


def test_top_n_per_group_skips_ranks_after_ties(spark):
    ranked_df = top_n_per_group(
        create_grouped_df(spark, {"a": [9, 9, 7], "b": [9, 7, 7, 1], "c": [None, 1]}),
        ["key"],
        "x",
        2,
    )
    assert collect_sorted(ranked_df, "key", "place") == [
        ("a", 1),
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("b", 2),
        ("c", 1),
        ("c", 2),
    ]


def test_yoy_growth_is_null_when_prior_year_is_missing(spark):
    totals_df = create_small_df(
        spark,
        [("a", 2017, 50), ("a", 2019, 100), ("a", 2020, 150)],
        "key string, year int, x bigint",
    )
    growth_df = with_yoy_growth(totals_df, ["key"], "x", "ago")
    assert collect_sorted(growth_df, "year", "ago", "growth") == [
        (2017, None, None),
        (2019, None, None),
        (2020, 100, 50.0),
    ]


@pytest.mark.parametrize("banded", [False, True])
@pytest.mark.parametrize("interpolate", [True, False])
def test_exact_percentiles_match_numpy(spark, banded, interpolate):
    rng = Random(2)
    groups = {
        "spread": [rng.lognormvariate(0, 3) * rng.choice((1, -1)) for _ in range(1500)],
        "one band": [1000 + rng.random() / 1000 for _ in range(300)],
        "ties": [float(rng.randrange(3)) for _ in range(200)],
        "pair": [1.0, 1e12, None],
        None: [4.0],
    }
    percentiles = {"p0": 0, "p50": 50, "p97": 97, "p100": 100}
    df = create_grouped_df(spark, groups | {"no values": [None]}, "double")
    actual_df = exact_percentiles(
        df, ["key"], "x", percentiles, interpolate=interpolate, banded=banded
    )
    expected = [("no values", 0, None, None, None, None)]
    for key, values in groups.items():
        values = [value for value in values if value is not None]
        numpy_percentiles = np.percentile(
            values,
            list(percentiles.values()),
            method="linear" if interpolate else "lower",
        )
        expected.append((key, len(values), *numpy_percentiles.tolist()))
    assert_same_rows(actual_df.collect(), expected)


def test_sigma_clip_matches_exact_arithmetic_reference(spark):
    rng = Random(3)
    groups = {
        "exactly three sigmas": [0] * 9 + [10],
        "just beyond": [0] * 10 + [10],
        "many passes": [600] * 40
        + [sign * 3**power for power in range(7, 22) for sign in (1, -1)],
        "limit inside a band": [10**9 + round(rng.gauss(0, 40)) for _ in range(400)]
        + [10**9 + 900, 10**9 - 400],
        None: [5],
    }
    actual_df = sigma_clip(
        create_grouped_df(spark, groups | {"no values": [None]}), ["key"], "x"
    )
    assert_same_rows(
        actual_df.collect(),
        [(key, *brute_force.clipped(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_clipped_route_durations(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    columns = "pickup_locationid, dropoff_locationid, list(date_diff('second', pickup_datetime, dropoff_datetime))"
    routes = select(
        columns,
        "fact_trips",
        data_dir,
        "WHERE dropoff_datetime - pickup_datetime NOTNULL GROUP BY ALL",
    )
    expected = [
        (src, dst, *brute_force.clipped(seconds.tolist()))
        for src, dst, seconds in routes.to_numpy()
    ]
    assert_same_rows(route_duration_clipping(spark, data_dir).collect(), expected)


def test_daily_peak_overlap_matches_per_minute_counts(spark):
    rng, origin = Random(4), datetime(2019, 3, 9)
    spans = [
        (start := rng.randrange(0, 4000, 5), start + rng.choice((5, 15, 200, 1440)))
        for _ in range(150)
    ]
    spans += [(10 * 1440 - 5, 10 * 1440), (12 * 1440, 13 * 1440)]
    rows = [
        ("a", origin + timedelta(minutes=start), origin + timedelta(minutes=end))
        for start, end in spans
    ]
    expected = []
    for day in range(14):
        overlap_counts = [
            sum(start <= day * 1440 + minute < end for start, end in spans)
            for minute in range(1440)
        ]
        if peak := max(overlap_counts):
            peak_time = origin + timedelta(days=day, minutes=overlap_counts.index(peak))
            expected.append((peak_time.date(), "a", peak, peak_time))
    intervals_df = create_small_df(
        spark, rows, "key string, opens timestamp_ntz, closes timestamp_ntz"
    )
    assert (
        collect_sorted(daily_peak_overlap(intervals_df, ["key"], "opens", "closes"))
        == expected
    )


def test_sessionization_matches_sequential_reference(spark):
    rng, gap = Random(5), timedelta(hours=6)
    timestamps = [
        datetime(1969, 12, 20)
        + timedelta(hours=rng.randrange(600), microseconds=rng.randrange(2))
        for _ in range(150)
    ]
    spans_df = build_activity_spans(
        create_grouped_df(spark, {"a": timestamps}, "timestamp_ntz"), "key", "x", gap
    )
    assert collect_sorted(
        merge_spans(spans_df, "key", gap).drop("key")
    ) == brute_force.sessionize(timestamps, gap)


@pytest.mark.parametrize("one_in", [1, 10, 100])
def test_stratified_sample_selects_smallest_ids_per_stratum(spark, one_in):
    sizes = {"large": 9001, "even": 100, None: 1} | {
        f"small {size}": size for size in range(2, 40)
    }
    groups = {
        key: [md5(f"{key}{n}".encode()).hexdigest() for n in range(size)]
        for key, size in sizes.items()
    }
    expected = [
        (key, digest, len(ids) / math.ceil(len(ids) / one_in))
        for key, ids in groups.items()
        for digest in sorted(ids)[: math.ceil(len(ids) / one_in)]
    ]
    df = create_grouped_df(spark, groups, "string")
    sampler = StratifiedSample(["key"], "x", one_in)
    assert_same_rows(sampler.draw(df, sampler.plan(df)).collect(), expected)
