"""Tests for the ML models: holdout performance, data leakage, and small or edge-case inputs."""

import dataclasses
import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitmill.functions.dates import HOUR, WEEK
from hitmill.models import bots, forecast, novelty, segments, templates
from hitmill.plans import models, terms
from hitmill.sources.tables import read_requests, read_table
from tests.statements import fetch_sql_rows
from tests.support import (
    START_TIME,
    assert_rows_equal,
    at,
    make_df,
    make_request,
    staged,
)

ROLES_SQL = f"""
SELECT client_ip,
    CASE WHEN latest < '{models.TEST_SPLIT_DATE}' THEN 'train'
         WHEN latest IS NOT NULL THEN 'test' ELSE 'unlabelled' END
FROM (SELECT DISTINCT client_ip FROM staged_requests WHERE client_ip IS NOT NULL)
LEFT JOIN (
    SELECT client_ip, max(labelled_on) AS latest FROM client_labels
    WHERE is_bot IS NOT NULL GROUP BY ALL) USING (client_ip)"""


def test_every_client_gets_dataset_split_and_bot_score(spark, data_dir):
    scored = models.classify_bot_clients(spark, data_dir)
    assert_rows_equal(scored.drop("bot_score"), fetch_sql_rows(data_dir, ROLES_SQL))
    assert all(0 <= row.bot_score <= 1 for row in scored.collect())


def test_classifier_detects_bots_without_label_leakage(spark, large_dir):
    requests = read_requests(spark, large_dir)
    labels = read_table(spark, large_dir, "client_labels")
    scored = bots.score_clients(requests, labels, models.TEST_SPLIT_DATE)
    assert scored.quality["area_under_roc"] >= 0.75

    is_held_out = F.col("labelled_on") >= F.lit(models.TEST_SPLIT_DATE)
    flipped_labels = labels.withColumn("is_bot", F.col("is_bot") != is_held_out)
    rescored = bots.score_clients(requests, flipped_labels, models.TEST_SPLIT_DATE)
    assert rescored.quality["area_under_roc"] < 0.5
    assert_rows_equal(rescored.predictions, scored.predictions)


def test_deserialized_model_scores_unseen_clients(spark):
    def make_requests_df(*clients):
        methods = {
            client: "HEAD" if client.startswith("robot") else "GET"
            for client in clients
        }
        return staged(
            spark,
            [
                make_request(client=client, verb=method)
                for client, method in methods.items()
            ],
        )

    train_df = bots.extract_client_features(
        make_requests_df("robot1", "robot2", "person1", "person2")
    )
    model = bots.fit(
        train_df.withColumn("label", F.col("client_ip").startswith("robot").cast("int"))
    )
    restored_model = bots.BotModel(**json.loads(json.dumps(dataclasses.asdict(model))))
    test_df = bots.extract_client_features(make_requests_df("robot3", "person3"))
    assert_rows_equal(
        test_df.filter(restored_model.score() > 0.5).select("client_ip"), [("robot3",)]
    )


def test_latest_labels_skip_nulls_and_prefer_bot_on_ties(spark):
    early = dt.date(2024, 4, 1)
    late = dt.date(2024, 4, 2)
    label_rows = [
        ("a", True, early),
        ("a", False, late),
        ("b", False, late),
        ("b", True, late),
    ]
    label_rows += [("c", True, early), ("c", None, late), ("d", None, late)]
    labels = bots.get_latest_labels(make_df(spark, label_rows, "client_labels"))
    assert_rows_equal(labels, [("a", late, 0.0), ("b", late, 1.0), ("c", early, 1.0)])


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_clients_are_assigned_to_nearest_centroid(spark, data_dir):
    clients = models.cluster_clients(spark, data_dir)
    features_sql = f"""
        SELECT client_ip, count(*), count(DISTINCT route),
            count(*) FILTER ({terms.CLIENT_ERROR}) / count(*)
        FROM staged_requests WHERE client_ip IS NOT NULL GROUP BY client_ip"""
    assert_rows_equal(clients.drop("segment"), fetch_sql_rows(data_dir, features_sql))

    matrix = np.array(clients.drop("client_ip").collect())
    points, assignments = (
        np.column_stack([np.log1p(matrix[:, :2]), matrix[:, 2]]),
        matrix[:, 3],
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == assignments).mean() >= 0.99


@pytest.mark.parametrize("clients, used", [("", 0), ("ab", 1), ("abcc", 2)])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, clients, used):
    segmented_df = segments.segment_clients(
        staged(spark, [make_request(client=client) for client in clients])
    )
    assert len({row.segment for row in segmented_df.collect()}) == used


def test_forecast_covers_every_hour_of_week(spark, data_dir):
    forecast_df = models.forecast_hourly_traffic(spark, data_dir)
    hourly_counts_sql = f"""
        SELECT hour_start, count(moment)
        FROM (SELECT TIMESTAMP '{models.FORECAST_CUTOFF}' + to_hours(range) AS hour_start
              FROM range(168))
        LEFT JOIN {terms.TIMESTAMPED_REQUESTS} ON date_trunc('hour', moment) = hour_start GROUP BY ALL"""
    assert_rows_equal(
        forecast_df.drop("forecast"), fetch_sql_rows(data_dir, hourly_counts_sql)
    )
    assert all(0 <= row.forecast < math.inf for row in forecast_df.collect())


def test_forecast_beats_naive_baselines_without_data_leakage(spark, large_dir):
    requests = read_requests(spark, large_dir)
    cutoff = models.FORECAST_CUTOFF
    result = forecast.forecast_week(requests, cutoff)
    errors = [row.forecast - row.requests for row in result.predictions.collect()]
    assert result.quality["rmse"] == pytest.approx(np.sqrt(np.mean(np.square(errors))))
    assert result.quality["rmse"] < result.quality["rmse_of_week_before"]
    assert result.quality["rmse"] < result.quality["rmse_of_best_constant"]

    train_only = forecast.forecast_week(
        requests.filter(f"request_date < '{cutoff.date()}'"), cutoff
    )
    assert_rows_equal(
        train_only.predictions.drop("requests"), result.predictions.drop("requests")
    )


@pytest.mark.parametrize("weekend", [(0, 1, 2), (4, 0, 1)])
def test_purely_seasonal_traffic_is_forecast_exactly(spark, weekend):
    def get_volume(timestamp):
        return (weekend if timestamp.weekday() >= 5 else (0, 1, 2))[timestamp.hour // 8]

    rows = [
        make_request(second)
        for second in range(-3 * WEEK, 0, HOUR)
        for _ in range(get_volume(at(second)))
    ]
    predictions = forecast.forecast_week(
        staged(spark, rows), START_TIME
    ).predictions.collect()
    assert [row.forecast for row in predictions] == pytest.approx(
        [get_volume(row.hour_start) for row in predictions]
    )


def test_every_line_gets_finite_novelty_score(spark, data_dir):
    scored = models.score_unusual_requests(spark, data_dir).collect()
    line_ids = fetch_sql_rows(data_dir, f"SELECT line_id FROM {terms.RAW_LOG}")
    assert sorted(row[:1] for row in scored) == sorted(line_ids)
    assert all(0 <= row.score < math.inf and row.reason for row in scored)


def test_injected_anomalies_score_above_holdout_p95(spark, sample_dir):
    requests = read_requests(spark, sample_dir)
    model = novelty.fit_baseline(requests.filter("request_date < '2024-03-18'"))
    holdout_df = novelty.score_requests(
        requests.filter("request_date >= '2024-03-18'"), model
    )
    p95_score = np.quantile(
        [row.score for row in holdout_df.select("score").collect()], 0.95
    )
    # Synthetic attack requests, keyed by the expected anomaly reason.
    anomalies = {
        "verb_used": make_request(verb="TRACE", response_bytes=17_000.0),
        "status": make_request(http_status="418", response_bytes=17_000.0),
        "response_size": make_request(response_bytes=1e12),
        "route_family": make_request(
            route="/cgi-bin/../../etc/passwd", response_bytes=17_000.0
        ),
    }
    anomaly_rows = [row | {"weekday": reason} for reason, row in anomalies.items()]
    for row in novelty.score_requests(staged(spark, anomaly_rows), model).collect():
        assert row.score > p95_score
        assert row.reason == row.weekday


def test_templates_parameterize_slugs_and_file_names_but_not_static_routes(spark):
    slugs = [first + second for first in "xyz" for second in "uvwxyz"]
    rows = [make_request(route=f"/blog/{slug}/comments") for slug in slugs]
    rows += [
        make_request(route=f"/img/{index}/{slug}.PNG")
        for index, slug in enumerate(slugs)
    ]
    rows += [
        make_request(route=route)
        for route in ("/account/login", "/account/logout", "/", None)
    ]
    rows += [
        make_request(route=f"/account/{slug}", http_status="404") for slug in slugs
    ]
    model = templates.learn_templates(staged(spark, rows))
    route_counts = model.summary.select("template", "routes")
    assert_rows_equal(
        model.label(staged(spark, rows)).groupBy("template").count().dropna(),
        route_counts,
    )
    assert dict(route_counts.collect()) == {
        "/blog/{name}/comments": 18,
        "/img/{id}/{name}.png": 18,
        "/account/{name}": 18,
        "/account/login": 1,
        "/account/logout": 1,
        "/": 1,
    }


def test_templates_account_for_every_route_and_request(spark, data_dir):
    summary = models.learn_route_templates(spark, data_dir).collect()
    totals = fetch_sql_rows(
        data_dir, "SELECT count(DISTINCT route), count(route) FROM staged_requests"
    )
    assert [
        (sum(r.routes for r in summary), sum(r.requests for r in summary))
    ] == totals


def test_features_approximate_route_cardinality_across_scales(spark):
    route_counts = {"one": 1, "many": 100, "very many": 5_000}
    rows = [
        make_request(0, client, f"/{n}")
        for client, count in route_counts.items()
        for n in range(count)
    ]
    estimates_df = bots.extract_client_features(staged(spark, rows)).select(
        "client_ip", F.expm1("log_routes")
    )
    assert dict(estimates_df.collect()) == pytest.approx(route_counts, rel=0.25)
