"""Test sketches against exact results, service areas against brute force, and models on holdouts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from celltally import Selection, Star
from celltally.functions import clock
from celltally.operators import (
    forecast,
    service_areas,
    sketches,
    subscriber_models,
    usage,
)
from celltally.plans.summaries import DailySummaries
from celltally.queries import estimates, estimates_sql
from celltally.schemas import FACTS
from tests.support import (
    SUBSCRIBERS,
    TOWERS,
    assert_matches_sql,
    at,
    get_data_file_mtimes,
    make_fact,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(params=["odd_tables", "sample_tables", "large_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def make_small_star(spark, folder, facts):
    tables = {
        "fact_usage_events": facts,
        "dim_tower": TOWERS,
        "dim_subscriber": SUBSCRIBERS,
    }
    return Star.from_folder(spark, write_tables(folder, **tables))


def pair_estimates_with_exact(result_df, folder, sql):
    """Return (estimate, exact) pairs from the last column, asserting all other columns match."""
    approx_rows = collect_sorted_rows(result_df)
    exact_rows = sorted(run_sql(folder, sql)[1])
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    return [(approx[-1], exact[-1]) for approx, exact in zip(approx_rows, exact_rows)]


def test_approx_weekly_tower_subscribers_within_tolerance(spark, folder):
    result_df = estimates.approx_tower_subscribers(spark, folder)
    pairs = pair_estimates_with_exact(
        result_df, folder, estimates_sql.EXACT_TOWER_SUBSCRIBERS
    )
    assert all(
        abs(estimate - exact) <= max(0.05 * exact, 1) for estimate, exact in pairs
    )


def test_approx_period_subscribers_within_tolerance(spark, folder):
    result_df = estimates.approx_period_subscribers(spark, folder)
    pairs = pair_estimates_with_exact(
        result_df, folder, estimates_sql.EXACT_PERIOD_SUBSCRIBERS
    )
    assert all(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    )


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark, tmp_path):
    # Subscriber 1 has a third of the events, subscriber 2 has 1% and subscriber 3 has 0.4%.
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 300 IN (1, 2, 4) THEN 2 WHEN id % 750 IN (5, 7, 8)"
    facts_df = spark.range(300_000).select(
        F.expr(f"{key_expr} THEN 3 ELSE id + 10 END AS subscriber_key"),
        F.lit(11).cast("long").alias("tower_key"),
        clock.timestamp_literal(at()).alias("event_ts"),
    )
    star = make_small_star(spark, tmp_path, [])
    star.facts = facts_df.unionByName(star.facts, allowMissingColumns=True)
    star.subscribers = spark.range(400_000).selectExpr(
        "id subscriber_key", "id subscriber_id"
    )

    [(sketch_bytes,)] = collect_sorted_rows(
        sketches.daily_sketches(star), F.length("subscribers")
    )
    [(estimate,)] = collect_sorted_rows(
        sketches.weekly_tower_subscribers(star), "approx_subscribers"
    )
    heavy_hitters = dict(
        collect_sorted_rows(
            sketches.heavy_subscribers(star), "subscriber_id", "approx_events"
        )
    )
    assert sketch_bytes < 20_000 and estimate == pytest.approx(195_803, rel=0.05)
    assert heavy_hitters == pytest.approx({1: 100_000, 2: 3000}, abs=1500)


def test_summary_refresh_overwrites_only_selected_date_partitions(spark, tmp_path):
    summaries = DailySummaries(spark, str(tmp_path / "summaries"))
    facts = [
        make_fact(n, at(1440 * n), subscriber=101, tower=11 + n // 2) for n in range(3)
    ]
    summaries.refresh(make_small_star(spark, tmp_path / "before", facts))
    original_mtimes = get_data_file_mtimes(tmp_path / "summaries/event_date=2024-03-03")

    corrected_star = make_small_star(
        spark, tmp_path / "after", [make_fact(7, subscriber=102), make_fact(8)]
    )
    summaries.refresh(corrected_star, Selection("2024-03-01", "2024-03-02"))
    summaries_df = summaries.read()
    assert collect_sorted_rows(summaries_df, "event_date", "event_count") == [
        (date(2024, 3, 1), 2),
        (date(2024, 3, 3), 1),
    ]
    assert (
        get_data_file_mtimes(tmp_path / "summaries/event_date=2024-03-03")
        == original_mtimes
    )
    assert collect_sorted_rows(
        sketches.selection_subscribers(summaries_df, Selection())
    ) == [(3, 2)]
    south_selection = Selection(date_to="2024-03-03", region="South")
    assert collect_sorted_rows(
        sketches.selection_subscribers(summaries_df, south_selection)
    ) == [(1, 1)]


def test_heavy_subscribers_include_large_shares_and_exclude_small_shares(spark, folder):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            estimates.approx_heavy_subscribers(spark, folder)
        )
    }
    for *key, events, total in run_sql(folder, estimates_sql.EXACT_SUBSCRIBER_SHARES)[
        1
    ]:
        if reported := heavy_hitters.pop(tuple(key), None):
            assert events >= 0.005 * total
            assert reported == (pytest.approx(events, abs=0.005 * total), total)
        else:
            assert events < 0.01 * total
    assert not heavy_hitters


def test_approx_percentiles_within_rank_tolerance(spark, folder):
    exact_sizes = {
        row[:2]: row[2] for row in run_sql(folder, estimates_sql.EXACT_EVENT_SIZES)[1]
    }
    rows = collect_sorted_rows(estimates.approx_usage_percentiles(spark, folder))
    assert [row[:2] for row in rows] == sorted(exact_sizes)
    for plan, event_type, count, *percentiles, max_size in rows:
        sizes = exact_sizes[plan, event_type]
        assert (count, max_size) == (len(sizes), sizes[-1])
        for quantile, size in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            lower_rank = bisect_left(sizes, size)
            upper_rank = bisect_right(sizes, size)
            assert lower_rank < upper_rank
            assert (
                lower_rank / count <= quantile + 0.005
                and upper_rank / count >= quantile - 0.005
            )


@pytest.mark.parametrize("busy_above", [0, 200, 10_000])
def test_tower_transitions_are_independent_of_timeline_partitioning(spark, busy_above):
    rng, seconds = random.Random(2), 0
    facts = []
    for event_number in rng.sample(range(900), 900):
        seconds += rng.choice([0, 0, 1, 59, 61, 1800, 3600, 3601])
        subscriber = rng.choice([1, 1, 1, 2, 3, 4])
        facts.append(
            make_fact(event_number, at(0, seconds), subscriber, tower=rng.randrange(6))
        )

    timeline = sorted(
        (subscriber_key, event_ts, id_, tower)
        for id_, subscriber_key, tower, _, event_ts, *_ in facts
    )
    expected = Counter(
        (min(a[3], b[3]), max(a[3], b[3]))
        for a, b in pairwise(timeline)
        if a[0] == b[0] and a[3] != b[3] and (b[1] - a[1]).total_seconds() <= 3600
    )
    transitions_df = service_areas.count_tower_transitions(
        make_df(spark, FACTS, facts), busy_above
    )
    assert {
        (a, b): count for a, b, count in collect_sorted_rows(transitions_df)
    } == expected


def test_long_tower_chain_forms_one_connected_component(spark):
    # Edge weights grow along the chain, so each tower links to the next; tower 500 is isolated.
    transitions_df = spark.range(499).selectExpr(
        "id AS tower_a", "id + 1 AS tower_b", "id + 1 AS moves"
    )
    towers_df = spark.range(501).selectExpr(
        "id AS tower_key", "printf('TWR-%04d', id) cell_tower_id"
    )
    areas_df = service_areas.label_connected_components(
        service_areas.main_neighbors(transitions_df, towers_df)
    )
    actual = Counter(collect_sorted_rows(areas_df, "area_id", "area_towers"))
    assert actual == {("TWR-0000", 500): 500, ("TWR-0500", 1): 1}


@pytest.mark.parametrize("folder", ["sample_tables", "large_tables"], indirect=True)
def test_forecast_outperforms_mean_baseline(spark, folder):
    result_df = estimates.hourly_traffic_forecast(spark, folder)
    assert_matches_sql(
        result_df.drop("forecast_events"), folder, estimates_sql.FORECAST_ACTUALS
    )
    columns = ("actual_events", "baseline_events", "forecast_events")
    actual, baseline, predicted = np.array(collect_sorted_rows(result_df, *columns)).T
    assert (predicted >= 0).all()
    assert ((predicted - actual) ** 2).sum() <= 0.6 * ((baseline - actual) ** 2).sum()


def test_forecast_reproduces_seasonality_and_skips_unseen_regions(spark):
    def get_event_count(hour):
        return (
            0 if hour.hour < 6 else 10 * hour.hour * (1 if hour.isoweekday() > 5 else 3)
        )

    hours = [at(60 * step) for step in range(4 * forecast.WEEK_HOURS)]
    rows = [
        ("North", hour, get_event_count(hour))
        for hour in hours
        if get_event_count(hour)
    ]
    rows.append(("Newly built", hours[-1], 5))
    counts_df = make_df(
        spark, "region string, hour_utc timestamp, event_count bigint", rows
    )
    last_week = hours[-forecast.WEEK_HOURS :]
    result_df = forecast.forecast_hours(counts_df, hours[0], last_week[0])
    assert collect_sorted_rows(result_df, "region", "hour_utc", "forecast_events") == [
        ("North", hour, pytest.approx(get_event_count(hour))) for hour in last_week
    ]


def test_forecast_has_no_leakage_from_holdout_week(odd_star):
    def predict(selection):
        hourly_df = usage.usage_by(odd_star, selection, "region", "hour_utc")
        result_df = forecast.forecast_hours(
            hourly_df, "2024-02-02T00:00:00Z", "2024-02-23T00:00:00Z"
        )
        return {
            row[:2]: row[2]
            for row in collect_sorted_rows(
                result_df, "region", "hour_utc", "forecast_events"
            )
        }

    assert predict(Selection()) == predict(Selection(date_to="2024-02-22"))


@pytest.mark.parametrize("folder", ["sample_tables", "large_tables"], indirect=True)
def test_segments_form_four_compact_clusters(spark, folder):
    result_df = estimates.subscriber_usage_segments(spark, folder)
    assert_matches_sql(
        result_df.drop("segment_no"), folder, estimates_sql.SEGMENT_VOLUMES
    )
    values = np.array([row[1:] for row in collect_sorted_rows(result_df)])
    features, segments = np.log1p(values[:, :3]), values[:, 3].astype(int)
    features = (features - features.mean(0)) / features.std(0)

    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment_no].mean(0) for segment_no in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_segments_are_independent_of_input_partitioning(odd_star):
    usage_df = usage.subscriber_usage(odd_star)
    first_df, second_df = (
        subscriber_models.usage_segments(usage_df.repartition(n)) for n in (1, 7)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)


def make_numbered_star(spark, folder, facts, active_flags):
    subscribers = [
        (key, f"SUB-{key:06d}", "prepaid", "Velmora", date(2020, 1, 1), is_active)
        for key, is_active in enumerate(active_flags)
    ]
    tables_path = write_tables(
        folder, fact_usage_events=facts, dim_subscriber=subscribers
    )
    return Star.from_folder(spark, tables_path)


def test_segments_recover_synthetic_usage_patterns(spark, tmp_path):
    usage_patterns = [("voice", 90_000), ("sms", 900), ("data", 2**33), ("data", None)]
    facts = [
        make_fact(key, subscriber=key, kind=event_type, size=size and size + key)
        for key, (event_type, size) in enumerate(usage_patterns * 15)
    ]
    usage_df = usage.subscriber_usage(
        make_numbered_star(spark, tmp_path, facts, [True] * 70)
    )
    segments = [
        row[-1]
        for row in collect_sorted_rows(subscriber_models.usage_segments(usage_df))
    ]
    assert sorted(segments[:4]) == [0, 1, 2, 3] and segments == segments[:4] * 15


def test_risk_is_high_for_subscribers_without_recent_events(spark, tmp_path):
    active_days = [range(20), range(3, 20, 2), range(5), ()] * 20
    facts = [
        make_fact(100 * key + day, at(1440 * day), subscriber=key, size=None)
        for key, days in enumerate(active_days)
        for day in days
    ]
    star = make_numbered_star(
        spark, tmp_path, facts, [19 in days for days in active_days]
    )
    profiles_df = subscriber_models.activity_profiles(star.facts, star.subscribers)
    scored_df = subscriber_models.inactivity_risk(
        profiles_df, F.col("subscriber_id") < "SUB-000020"
    )
    assert (
        collect_sorted_rows(scored_df, "is_active", F.col("risk") < 0.5)
        == [(0, 0)] * 10 + [(1, 1)] * 10
    )


def test_identical_subscribers_share_one_segment(spark, tmp_path):
    star = make_small_star(
        spark, tmp_path, [make_fact(1, subscriber=101), make_fact(2, subscriber=102)]
    )
    segments_df = subscriber_models.usage_segments(usage.subscriber_usage(star))
    assert collect_sorted_rows(segments_df, "segment_no") == [(0,), (0,)]


def test_inactivity_risk_meets_minimum_holdout_auc(spark, large_tables):
    result_df = estimates.subscriber_inactivity_risk(spark, large_tables)
    assert_matches_sql(
        result_df.drop("risk"), large_tables, estimates_sql.HELD_OUT_SUBSCRIBERS
    )
    is_active, risk = np.array(
        collect_sorted_rows(result_df, "is_active", "risk"), dtype=float
    ).T
    margins = risk[is_active == 0][:, None] - risk[is_active == 1]
    assert ((0 <= risk) & (risk <= 1)).all()
    assert (np.sign(margins).mean() + 1) / 2 >= 0.75


def test_risk_scores_are_independent_of_holdout_labels(odd_star):
    is_holdout = F.col("subscriber_id").endswith("2")

    def compute_risk_scores(is_active):
        subscribers_df = odd_star.subscribers.withColumn("is_active", is_active)
        profiles_df = subscriber_models.activity_profiles(
            odd_star.facts, subscribers_df
        )
        scored_df = subscriber_models.inactivity_risk(profiles_df, is_holdout)
        return collect_sorted_rows(scored_df, "subscriber_id", "risk")

    assert compute_risk_scores(F.col("is_active")) == compute_risk_scores(
        F.col("is_active") != is_holdout
    )
    assert len({risk for _, risk in compute_risk_scores(F.lit(True))}) == 1
