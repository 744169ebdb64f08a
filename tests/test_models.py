"""Test that the models report observed values exactly and outperform naive baselines on the holdout period."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from statistics import mean, median

import numpy as np
import pyarrow.parquet as pq

from tests.records import at, make_event, record, collect_rows, collect_sorted_values
from tests.trials import parametrize_jobs, to_multiset
from tillflow.functions.times import DAY, HOUR
from tillflow.models.anomalies import traffic_anomaly_model
from tillflow.models.forecast import forecast_arrivals, traffic_forecast
from tillflow.models.propensity import conversion_propensity_model
from tillflow.models.recommendations import product_recommendations
from tillflow.models.segments import ACTIVITY_FEATURES, customer_segments
from tillflow.models.shipping_time import (
    shipping_time_model,
    compute_shipment_durations,
    with_predicted_hours,
)
from tillflow.models.training import TRAINING_CUTOFF, arrived_before, load_model
from tillflow.schemas import ORDER, POSITION_COLUMNS, ROUTES, VIEW
from tillflow.sources.tables import read_table
from tillflow.storage import Location


@parametrize_jobs(conversion_propensity_model)
def test_every_holdout_view_has_a_probability(outcome):
    outcome.assert_as_stated()
    assert all(0 <= row["probability"] <= 1 for row in outcome.rows)


@parametrize_jobs(conversion_propensity_model, shops=["sample"])
def test_propensity_ranks_converting_views_higher_and_is_calibrated(outcome):
    scores, converted = (
        np.array([row[column] for row in outcome.rows])
        for column in ("probability", "converted")
    )
    auc = (np.sign(scores[converted, None] - scores[~converted]).mean() + 1) / 2
    assert auc >= 0.60
    assert abs(scores.mean() - converted.mean()) <= 0.06


@parametrize_jobs(shipping_time_model)
def test_every_holdout_shipment_has_a_prediction(outcome):
    columns = ["partition_no", "record_offset", "order_id", "actual_hours"]
    assert to_multiset(outcome.rows, columns) == to_multiset(
        (row for row in outcome.stated() if not row["is_training"]), columns
    )
    assert all(0 <= row["predicted_hours"] < 1000 for row in outcome.rows)


@parametrize_jobs(shipping_time_model, shops=["sample"])
def test_shipping_model_beats_median_baseline(outcome):
    median_hours = median(
        row["actual_hours"] for row in outcome.stated() if row["is_training"]
    )
    mae = mean(
        abs(row["actual_hours"] - row["predicted_hours"]) for row in outcome.rows
    )
    assert mae <= 0.85 * mean(
        abs(row["actual_hours"] - median_hours) for row in outcome.rows
    )


@parametrize_jobs(shipping_time_model, shops=["awkward"])
def test_saved_shipping_model_reproduces_predictions(spark, outcome):
    holdout = compute_shipment_durations(
        read_table(spark, str(outcome.data_dir), "event_records")
    ).filter(~arrived_before(TRAINING_CUTOFF))
    predictions = with_predicted_hours(
        holdout, load_model(Location(spark, outcome.work_dir / "model"))
    )
    columns = [*POSITION_COLUMNS, "predicted_hours"]
    assert outcome.rows and to_multiset(
        collect_rows(predictions.select(*columns)), columns
    ) == to_multiset(outcome.rows, columns)


def get_interacted_products(
    interactions: list[dict], is_training: bool
) -> dict[str, set[str]]:
    products = defaultdict(set)
    for interaction in interactions:
        if interaction["is_training"] == is_training:
            products[interaction["customer_id"]].add(interaction["product_id"])
    return products


@parametrize_jobs(product_recommendations)
def test_recommends_up_to_five_known_unseen_products_per_customer(outcome):
    training, holdout = (
        get_interacted_products(outcome.stated(), is_training)
        for is_training in (True, False)
    )
    known_products = set().union(*training.values())
    recommendations = defaultdict(list)
    for row in sorted(outcome.rows, key=lambda row: row["suggestion_rank"]):
        recommendations[row["customer_id"]].append(row)
        assert row["hit"] == (row["product_id"] in holdout[row["customer_id"]])
    assert recommendations.keys() <= training.keys()
    for customer, seen_products in training.items():
        rows, unseen_products = (
            recommendations[customer],
            known_products - seen_products,
        )
        assert [row["suggestion_rank"] for row in rows] == list(
            range(1, min(5, len(unseen_products)) + 1)
        )
        assert len({row["product_id"] for row in rows} & unseen_products) == len(rows)
        assert rows == sorted(rows, key=lambda row: -row["score"])


@parametrize_jobs(product_recommendations, shops=["sample"])
def test_recommendations_beat_popularity_baseline(outcome):
    training, holdout = (
        get_interacted_products(outcome.stated(), is_training)
        for is_training in (True, False)
    )
    customer_counts = Counter(
        product for products in training.values() for product in products
    )
    popular_products = sorted(
        customer_counts, key=lambda product: (-customer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [
                    product
                    for product in popular_products
                    if product not in seen_products
                ][:5]
            )
        )
        for customer, seen_products in training.items()
    )
    assert sum(row["hit"] for row in outcome.rows) > baseline_hits


@parametrize_jobs(customer_segments)
def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(outcome):
    outcome.assert_as_stated()
    if outcome.rows:
        log_features = np.log1p(
            [[row[name] for name in ACTIVITY_FEATURES] for row in outcome.rows]
        )
        scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
            axis=0
        )
        segments = np.array([row["segment"] for row in outcome.rows])
        assert set(segments) == {0, 1, 2, 3}
        centroids = np.array(
            [scaled_features[segments == segment].mean(axis=0) for segment in range(4)]
        )
        distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
        assigned_distances = distances[np.arange(len(scaled_features)), segments]
        assert np.isclose(assigned_distances, distances.min(axis=1)).mean() >= 0.97
        assert assigned_distances.sum() <= 0.35 * (scaled_features**2).sum()
        assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


@parametrize_jobs(customer_segments, shops=["awkward"])
def test_saved_centroids_reproduce_segment_assignments(outcome):
    centroid_rows = collect_rows(pq.read_table(outcome.work_dir / "segments"))
    for customer in outcome.rows:
        distances = Counter()
        for row in centroid_rows:
            scaled = (np.log1p(customer[row["measure"]]) - row["log_mean"]) / row[
                "log_deviation"
            ]
            distances[row["segment"]] += (scaled - row["segment_mean"]) ** 2
        assert len(distances) == 4 and np.isclose(
            distances[customer["segment"]], min(distances.values())
        )


def test_forecast_uses_full_history_with_time_decay(spark):
    hourly_counts = [
        ("views", TRAINING_CUTOFF - timedelta(hours=age), 10 if age <= 28 * 24 else 50)
        for age in range(1, 100 * 24 + 1)
    ]
    arrivals = spark.createDataFrame(
        hourly_counts, "topic string, hour_start timestamp, actual_records long"
    )
    for half_life_days, expected in ((14, 10), (60, 50)):
        views = forecast_arrivals(arrivals, TRAINING_CUTOFF, 24, half_life_days).filter(
            "topic = 'views'"
        )
        assert collect_sorted_values(views, "forecast_records") == [expected] * 24


@parametrize_jobs(traffic_forecast)
def test_forecast_covers_every_topic_and_hour(outcome):
    arrivals = Counter(
        {
            (row["topic"], row["hour_start"]): row["actual_records"]
            for row in outcome.stated()
        }
    )
    topic_hours = (
        (topic, TRAINING_CUTOFF + timedelta(hours=hours_ahead))
        for topic in ROUTES
        for hours_ahead in range(72)
    )
    expected = Counter(
        (*topic_hour, arrivals[topic_hour]) for topic_hour in topic_hours
    )
    assert (
        to_multiset(outcome.rows, ["topic", "hour_start", "actual_records"]) == expected
    )
    assert all(row["forecast_records"] >= 0 for row in outcome.rows)


@parametrize_jobs(traffic_forecast, shops=["sample"])
def test_forecast_beats_topic_mean_baseline(outcome):
    topic_means = Counter()
    for row in outcome.stated():
        if TRAINING_CUTOFF - timedelta(days=11) <= row["hour_start"] < TRAINING_CUTOFF:
            topic_means[row["topic"]] += row["actual_records"] / (11 * 24)
    mae = mean(
        abs(row["actual_records"] - row["forecast_records"]) for row in outcome.rows
    )
    assert mae <= 0.9 * mean(
        abs(row["actual_records"] - topic_means[row["topic"]]) for row in outcome.rows
    )


@parametrize_jobs(traffic_anomaly_model)
def test_anomaly_model_scores_each_partition_hour_once(outcome):
    columns = ["topic", "partition_no", "window_start", "records"]
    assert to_multiset(
        (row for row in outcome.rows if row["records"]), columns
    ) == to_multiset(outcome.stated(), columns)
    assert max(to_multiset(outcome.rows, columns[:3]).values(), default=1) == 1
    if outcome.shop == "sample":
        assert mean(row["is_anomaly"] for row in outcome.rows) < 0.05


def test_anomaly_model_rescores_lagging_partition_without_data_loss(spark, topic):
    def make_hourly_views(partition: int, hours) -> list[dict]:
        return [
            {**make_event(VIEW, hour * HOUR + i), "partition_no": partition}
            for hour in hours
            for i in range(21)
        ]

    topic.send(*make_hourly_views(0, range(100)), *make_hourly_views(1, range(98)))
    lagging = traffic_anomaly_model(spark, topic.data_dir, topic.catch_up)
    assert collect_sorted_values(
        lagging.filter("is_anomaly"), "partition_no", "window_start"
    ) == [(1, at(98 * HOUR))]
    topic.send(*make_hourly_views(1, (98, 99)))
    caught_up = traffic_anomaly_model(spark, topic.data_dir, topic.catch_up)
    assert (
        collect_sorted_values(caught_up, "records", "is_anomaly") == [(21, False)] * 200
    )


def test_anomaly_model_retains_history_beyond_four_weeks(spark, topic):
    baseline_views = [
        make_event(VIEW, day * DAY + i) for day in range(3) for i in range(30)
    ]
    topic.send(*baseline_views, *(record(None, 40 * DAY + i) for i in range(5)))
    anomalies = traffic_anomaly_model(spark, topic.data_dir).filter(
        "is_anomaly AND records > 0"
    )
    assert collect_sorted_values(anomalies, "window_start", "signal") == [
        (at(40 * DAY), "view_share")
    ]


def test_anomaly_model_detects_injected_incidents_without_false_positives(spark, topic):
    rng, records = Random(5), []
    outage_hour = 101
    spike_hour = 110
    backlog_hour = 125
    bad_data_hour = 140
    for hour in range(6 * 24):
        baseline_count = rng.randint(36, 44) * (2 if hour % 24 < 12 else 1)
        for i in range(
            {outage_hour: 0, spike_hour: 4 * baseline_count}.get(hour, baseline_count)
        ):
            arrival_time = hour * HOUR + i
            event = make_event(
                ORDER if i % 4 == 0 else VIEW,
                arrival_time - (600 if hour == backlog_hour else 0.1),
                arrival_time,
            )
            records.append(
                record(None, arrival_time) if hour == bad_data_hour and i % 2 else event
            )
    topic.send(*records)

    anomalies = collect_rows(
        traffic_anomaly_model(spark, topic.data_dir).filter("is_anomaly")
    )
    assert {
        row["window_start"]: (row["signal"], row["departure"] > 0) for row in anomalies
    } == {
        at(outage_hour * HOUR): ("volume", False),
        at(spike_hour * HOUR): ("volume", True),
        at(backlog_hour * HOUR): ("delay", True),
        at(bad_data_hour * HOUR): ("bad_share", True),
    }
