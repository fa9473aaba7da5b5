from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from barsmith import Market, Table
from barsmith.jobs.models import forecast_ranges, score_trades
from barsmith.models import activity_clusters
from barsmith.models.activity_clusters import activity_profiles, cluster_profiles
from tests.support import (
    assert_same_rows,
    parse_ts,
    day,
    run_sql,
    make_session,
    make_tick,
    collect_tuples,
)

CUTOFF_DATE = "2024-12-01"


def test_range_forecast_beats_the_baseline_on_held_out_bars(spark, data_dir, out):
    forecasts = forecast_ranges(
        Market(spark, str(data_dir / "sf0.01")), out, CUTOFF_DATE
    ).toPandas()
    errors = Table(spark, f"{out}/errors").read().first()
    assert errors.bar_count == len(forecasts) >= 500
    assert errors.model_error == pytest.approx(
        (forecasts.predicted - forecasts.actual).abs().mean()
    )
    assert errors.model_error <= 0.95 * errors.baseline_error


@pytest.mark.parametrize("cutoff", [CUTOFF_DATE, "1999-01-01"])
def test_range_forecast_covers_expected_bars_with_or_without_training_data(
    awkward, as_if_large, out, cutoff
):
    expected_sql = f"""
        SELECT symbol, datetime, ln(high / low) AS actual, lag(actual) OVER series AS baseline
        FROM (
            SELECT * FROM bars WHERE interval_code = '1D' QUALIFY row_number() OVER (
                PARTITION BY symbol, datetime ORDER BY (downloaded_at, download_id, pos) DESC) = 1
        )
        WHERE isfinite(high) AND high >= low AND low > 0
        WINDOW series AS (PARTITION BY symbol ORDER BY datetime)
        QUALIFY row_number() OVER series > 5 AND datetime >= '{cutoff}'
    """
    forecasts = forecast_ranges(awkward, out, cutoff)
    assert_same_rows(forecasts.drop("predicted"), run_sql(awkward.folder, expected_sql))
    assert all(0 <= row.predicted < math.inf for row in forecasts.collect())


def test_range_forecast_does_not_look_ahead(spark, awkward, out):
    future_filter = "datetime >= timestamp_ntz'2024-12-10 00:00'"
    perturbed_market = Market(
        spark,
        bars=awkward.bars.withColumn(
            "high", expr(f"if({future_filter} AND high >= low, high * 3, high)")
        ),
    )
    original, perturbed = (
        forecast_ranges(market, f"{out}/{i}", CUTOFF_DATE).where(
            future_filter.replace(">=", "<=")
        )
        for i, market in enumerate((awkward, perturbed_market))
    )
    columns = "symbol", "datetime", "predicted"
    assert (
        collect_tuples(original, *columns) == collect_tuples(perturbed, *columns) != []
    )


def check_clusters(clustered, num_clusters):
    rows = clustered.orderBy("symbol").collect()
    profiles = np.array([r.profile for r in rows])
    labels = np.array([r.cluster for r in rows])
    assert list(dict.fromkeys(labels)) == list(range(num_clusters))
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    np.testing.assert_allclose(
        [row.distance for row in rows], assigned_distances, atol=1e-12
    )
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.02
    return labels.tolist()


def make_profile_df(spark, profiles):
    rows = [(f"X:{i:04}", 20, profile) for i, profile in enumerate(profiles.tolist())]
    return spark.createDataFrame(
        rows, "symbol string, tick_count bigint, profile array<double>"
    )


def test_activity_profiles(awkward):
    expected_sql = """
        SELECT symbol, len(parts) AS tick_count,
               [len(list_filter(parts, lambda p: p = i)) / len(parts) FOR i IN range(8)] AS profile
        FROM (
            SELECT symbol, list(8 * epoch_us(ts - reg_open) // epoch_us(reg_close - reg_open)) parts
            FROM (SELECT DISTINCT * FROM ticks) JOIN sessions USING (exchange)
            WHERE isfinite(price) AND ts >= reg_open AND ts < reg_close GROUP BY ALL
        ) WHERE tick_count >= 20 ORDER BY symbol
    """
    profiles = activity_profiles(awkward.ticks, awkward.sessions)
    assert (
        profiles.orderBy("symbol").toArrow().to_pylist()
        == run_sql(awkward.folder, expected_sql).to_pylist()
    )
    check_clusters(cluster_profiles(profiles), 4)


def test_clusters_converge_and_do_not_depend_on_partitioning(spark):
    profiles = make_profile_df(
        spark, np.random.default_rng(0).dirichlet([0.7] * 8, 1500)
    )
    first, second = (
        check_clusters(cluster_profiles(profiles.repartition(n)), 4) for n in (1, 7)
    )
    assert first == second


@pytest.mark.parametrize("different", [1, 3, 4, 5])
def test_cluster_count_is_capped_by_distinct_profiles(spark, different):
    profiles = make_profile_df(
        spark, np.repeat(np.eye(8)[:different], [30] + [1] * (different - 1), 0)
    )
    check_clusters(cluster_profiles(profiles), min(different, 4))


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        activity_clusters,
        "_seed_centres",
        lambda *_: np.eye(8)[:4] * [[1], [9], [9], [9]],
    )
    check_clusters(cluster_profiles(make_profile_df(spark, np.eye(8))), 4)


def test_scoring_flags_injected_errors_but_not_splits_or_overnight_gaps(market_of, out):
    rng = np.random.default_rng(3)
    dates = [day("2024-01-01") + dt.timedelta(offset) for offset in range(20)]
    ticks, injected_errors = [], {}
    for symbol, volatility in (("X:CALM", 0.0003), ("X:WILD", 0.01)):
        base_price = 100.0
        for seq in range(2000):
            date, step = dates[seq // 100], seq % 100
            base_price *= math.exp(rng.normal(0, volatility * (1 if step else 15)))
            split_factor = 10 if date >= dates[10] else 1
            price = base_price / split_factor
            size = rng.lognormal(3, 1) * split_factor
            # Inject fat-finger errors. A 3% jump is an error only for the low-volatility symbol.
            if seq % 200 in (0, 17, 18):
                price *= rng.choice([0.1, 1.03 if symbol == "X:CALM" and step else 10])
                injected_errors[symbol, seq] = "price"
            elif seq % 200 == 50:
                size, injected_errors[symbol, seq] = size * 1e5, "size"
            elif seq % 200 == 70:
                price, injected_errors[symbol, seq] = (
                    rng.choice([None, 0.0, math.nan]),
                    "broken",
                )
            time = parse_ts(f"{date} 09:15") + dt.timedelta(seconds=30 * step)
            ticks.append(make_tick(symbol, str(time), seq, price, size))
    market = market_of(
        ticks=ticks + ticks[:300],
        sessions=[make_session("X", str(date)) for date in dates],
        splits=[(symbol, dates[10], 10.0) for symbol in ("X:CALM", "X:WILD")],
    )
    scores = score_trades(market, out).collect()
    assert len(scores) == len(ticks)
    assert {
        row[:2]: row.review_reason for row in scores if row.review_reason
    } == injected_errors


def test_every_edge_case_tick_gets_one_finite_score(
    awkward, awkward_tables, as_if_large, out
):
    scores = score_trades(awkward, out).collect()
    assert sorted(row[:2] for row in scores) == sorted(
        {(t[0], t[3]) for t in awkward_tables["ticks"]}
    )
    assert all(0 <= row.score <= 99 for row in scores)
