"""Tests that evaluate the models on holdout dates excluded from training."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cabtrail import datasets
from cabtrail.models import airport_demand, anomalies, destinations, trip_estimates
from cabtrail.models.holdout import split_by_date
from cabtrail.models.stands import place_stands
from cabtrail.plans.scratch import checkpoint
from tests.brute_force import cell, flat
from tests.compare import assert_rows_equal
from tests.rows import (
    AIRPORT,
    DAY,
    HOUR,
    MINUTE,
    NOON_MS,
    TOWN,
    create_archive_df,
    offset_position,
    create_trips_df,
)

PREDICTION_COLUMNS = {
    trip_estimates.evaluate_duration: ["ride_id", "predicted_seconds"],
    trip_estimates.evaluate_fare: ["ride_id", "quoted_fare"],
    airport_demand.evaluate_classifier: ["ride_id", "probability"],
    airport_demand.evaluate_forecast: ["ride_date", "local_hour", "forecast"],
    destinations.evaluate_destinations: ["ride_id", "guess_no", "guess_y", "guess_x"],
}
parametrize_models = pytest.mark.parametrize(
    "evaluate", PREDICTION_COLUMNS, ids=lambda func: func.__name__
)


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return checkpoint(datasets.trips(spark, f"{data_root}/sf0.1"))


@pytest.fixture(scope="module")
def periods(trips):
    """Split the trips by date into training rows and holdout rows."""
    rows = trips.collect()
    dates = sorted({row.ride_date for row in rows})
    cutoff_date = dates[-math.ceil(len(dates) / 4)]
    return [row for row in rows if row.ride_date < cutoff_date], [
        row for row in rows if row.ride_date >= cutoff_date
    ]


def read_report(spark, model_dir):
    return spark.read.parquet(str(model_dir / "report")).first()


def test_split_holds_out_latest_quarter_of_distinct_dates(spark):
    days = [0, 0, 1, 2, 50, 300]
    rows = [
        (taxi_id, NOON_MS + day * DAY, NOON_MS + day * DAY + 1, [TOWN, TOWN])
        for taxi_id, day in enumerate(days)
    ]
    train_df, holdout_df = split_by_date(create_trips_df(spark, rows))
    assert (train_df.count(), sorted(row.ride_id for row in holdout_df.collect())) == (
        4,
        [5, 6],
    )


def test_duration_model_beats_median_baseline(spark, trips, periods, tmp_path):
    predictions = trip_estimates.evaluate_duration(trips, str(tmp_path)).collect()
    median_seconds = statistics.median(
        (row.end_ms - row.start_ms) / 1000 for row in periods[0]
    )
    error = statistics.median(
        abs(row.predicted_seconds - row.actual_seconds) for row in predictions
    )
    baseline = statistics.median(
        abs(median_seconds - row.actual_seconds) for row in predictions
    )
    assert {row.ride_id for row in predictions} == {row.ride_id for row in periods[1]}
    assert error < 0.35 * baseline and all(
        0 < row.predicted_seconds < math.inf for row in predictions
    )
    assert read_report(spark, tmp_path) == pytest.approx((error, baseline), rel=0.02)


def test_fare_model_beats_straight_line_baseline(spark, trips, tmp_path):
    predictions = trip_estimates.evaluate_fare(trips, str(tmp_path)).collect()
    error = statistics.median(abs(row.quoted_fare - row.fare) for row in predictions)
    baseline = statistics.median(
        abs(row.straight_fare - row.fare) for row in predictions
    )
    assert error < 0.2 * baseline and all(
        3.5 <= row.quoted_fare < math.inf for row in predictions
    )
    assert read_report(spark, tmp_path) == pytest.approx((error, baseline), rel=0.02)


def test_airport_classifier_meets_auc_threshold(spark, trips, tmp_path):
    predictions = airport_demand.evaluate_classifier(trips, str(tmp_path)).toPandas()
    positives, negatives = (
        predictions.probability[predictions.airport == label].to_numpy()
        for label in (True, False)
    )
    auc = (
        (positives[:, None] > negatives).mean()
        + (positives[:, None] >= negatives).mean()
    ) / 2
    assert auc > 0.85 and predictions.probability.between(0, 1).all()
    assert predictions.probability.mean() == pytest.approx(
        predictions.airport.mean(), abs=0.02
    )
    assert read_report(spark, tmp_path).area_under_roc == pytest.approx(auc)


def test_forecast_beats_mean_baseline(spark, trips, periods, tmp_path):
    predictions = airport_demand.evaluate_forecast(trips, str(tmp_path)).toPandas()
    train_rows, holdout_rows = periods
    hourly_mean = (
        sum(row.fare * row.airport for row in train_rows)
        / 24
        / len({row.ride_date for row in train_rows})
    )
    rmse, baseline = (
        ((estimate - predictions.revenue) ** 2).mean() ** 0.5
        for estimate in (predictions.forecast, hourly_mean)
    )
    assert len(predictions) == 24 * len({row.ride_date for row in holdout_rows})
    assert predictions.revenue.sum() == pytest.approx(
        sum(row.fare * row.airport for row in holdout_rows)
    )
    assert rmse < 0.9 * baseline and (predictions.forecast >= 0).all()
    assert read_report(spark, tmp_path) == pytest.approx((rmse, baseline))


def test_destination_model_beats_most_frequent_baseline(
    spark, trips, periods, tmp_path
):
    train_rows, holdout_rows = periods
    cell_counts = Counter(cell((row.to_lat, row.to_lon)) for row in train_rows)
    top_cells = sorted(
        cell_counts, key=lambda cell_id: (-cell_counts[cell_id], cell_id)
    )[:5]
    actual = {row.ride_id: cell((row.to_lat, row.to_lon)) for row in holdout_rows}
    predictions = defaultdict(set)
    for row in destinations.evaluate_destinations(trips, str(tmp_path)).collect():
        assert row[4:] == actual[row.ride_id] and row[2:4] in cell_counts
        predictions[row.ride_id].add(row[2:4])

    hit_rate = statistics.mean(
        cell_id in predictions[ride_id] for ride_id, cell_id in actual.items()
    )
    baseline = statistics.mean(cell_id in top_cells for cell_id in actual.values())
    assert {len(cells) for cells in predictions.values()} == {
        5
    } and hit_rate > 1.3 * baseline
    assert read_report(spark, tmp_path) == pytest.approx((hit_rate, baseline))


@pytest.fixture(scope="module")
def predict(tmp_path_factory):
    def run(evaluate, trips_df):
        predictions_df = evaluate(
            trips_df, str(tmp_path_factory.mktemp(evaluate.__name__))
        )
        return predictions_df.select(*PREDICTION_COLUMNS[evaluate]).collect()

    return run


@pytest.fixture(scope="module")
def with_altered_outcomes(trips, periods, predict, side_by_side):
    """Run each model on the trips and on a repartitioned copy with altered holdout labels."""
    is_holdout = F.col("ride_date") >= min(row.ride_date for row in periods[1])

    def run(evaluate):
        label_overrides = {
            "end_ms": "end_ms + 99999",
            "distance_km": "99",
            "fare": "99",
            "airport": "true",
        }
        if evaluate is destinations.evaluate_destinations:
            label_overrides["to_lat"] = "50"
        altered_df = trips.repartition(5)
        for name, expr in label_overrides.items():
            altered_df = altered_df.withColumn(
                name, F.when(is_holdout, F.expr(expr)).otherwise(F.col(name))
            )
        return predict(evaluate, trips), predict(evaluate, altered_df)

    return side_by_side("evaluate", run)


@parametrize_models
def test_predictions_ignore_row_order_and_holdout_labels(
    with_altered_outcomes, evaluate
):
    assert_rows_equal(*with_altered_outcomes[evaluate].result())


@pytest.fixture(scope="module")
def with_little_training(spark, predict, side_by_side):
    """Score one outlier trip with each model, after training on zero trips and on one trip."""
    holdout_row = (1, NOON_MS + DAY, NOON_MS + DAY + HOUR, [AIRPORT, (89.0, -179.0)])
    inputs = [
        [holdout_row],
        [holdout_row, (1, NOON_MS, NOON_MS + MINUTE, [TOWN, TOWN])],
    ]
    return side_by_side(
        "evaluate",
        lambda model: [predict(model, create_trips_df(spark, rows)) for rows in inputs],
    )


@parametrize_models
def test_models_handle_empty_and_single_row_training_sets(
    with_little_training, evaluate
):
    empty_set_predictions, single_row_predictions = with_little_training[
        evaluate
    ].result()
    assert all(row[-1] is None for row in empty_set_predictions)
    assert single_row_predictions and all(
        math.isfinite(row[-1]) for row in single_row_predictions
    )


def test_stand_placement_converges_and_beats_busiest_cells_baseline(trips, periods):
    pickups = [(row.from_lat, row.from_lon) for period in periods for row in period]

    def assign_clusters(centroids):
        clusters = [[] for _ in centroids]
        for point in map(flat, pickups):
            clusters[
                min(range(len(centroids)), key=lambda i: abs(point - centroids[i]))
            ].append(point)
        return clusters

    def inertia(centroids, clusters):
        return sum(
            abs(point - centroid) ** 2
            for centroid, cluster in zip(centroids, clusters)
            for point in cluster
        )

    rows = place_stands(trips).collect()
    stands = [flat((row.lat, row.lon)) for row in rows]
    clusters = assign_clusters(stands)
    assert [row.stand_no for row in sorted(rows, key=lambda row: row[1:3])] == list(
        range(1, 21)
    )
    assert [row.pickups for row in rows] == [len(cluster) for cluster in clusters]
    assert sum(row.squared_km for row in rows) == pytest.approx(
        inertia(stands, clusters)
    )
    assert inertia(
        [sum(cluster) / len(cluster) for cluster in clusters], clusters
    ) >= 0.99 * inertia(stands, clusters)

    top_cells = Counter(map(cell, pickups)).most_common(20)
    baseline = [
        sum(flat(point) for point in pickups if cell(point) == cell_id) / count
        for cell_id, count in top_cells
    ]
    assert inertia(stands, clusters) < inertia(baseline, assign_clusters(baseline))
    assert [row[:4] for row in place_stands(trips.repartition(3)).collect()] == [
        row[:4] for row in rows
    ]


def test_few_positions_in_one_cell_each_get_their_own_stand(spark):
    points = [
        offset_position((37.7812345678, -122.4112345678), north / 100)
        for north in range(7)
    ]
    rows = [
        (taxi_id, NOON_MS, NOON_MS + 1, [point, TOWN])
        for taxi_id, point in enumerate(points * 3)
    ]
    stands = place_stands(create_trips_df(spark, rows)).collect()
    assert stands == [
        (stand_no, *point, 3, 0.0) for stand_no, point in enumerate(points, start=1)
    ]


def test_injected_anomalies_rank_first_with_expected_cause(spark, tmp_path):
    rng = random.Random(0)

    def make_normal_path():
        return [
            offset_position(TOWN, step * 0.4 + rng.gauss(0, 0.03), rng.gauss(0, 0.05))
            for step in range(11)
        ]

    looping_path = make_normal_path()[:3] * 40 + make_normal_path()
    gps_outlier_path = make_normal_path()
    gps_outlier_path[5] = AIRPORT
    paths = [looping_path, gps_outlier_path, *(make_normal_path() for _ in range(300))]
    rows = [
        (taxi_id, NOON_MS, NOON_MS + len(path) * MINUTE, path)
        for taxi_id, path in enumerate(paths)
    ]
    features_df = anomalies.extract_trip_features(create_archive_df(spark, rows))
    anomalies.fit_baselines(features_df, str(tmp_path / "norms"))
    ranked = (
        anomalies.rank_anomalies(features_df, str(tmp_path / "norms"))
        .orderBy("review_rank")
        .collect()
    )

    assert [row.review_rank for row in ranked] == list(range(1, len(paths) + 1))
    assert {row.ride_id: row.suspicion for row in ranked[:2]} == {
        1: "meter_fraud",
        2: "gps_fault",
    }
    assert {row.suspicion for row in ranked[2:]} == {None}


def test_invalid_trips_are_deduplicated_and_ranked_first(spark, tmp_path):
    valid_trip = (1, NOON_MS, NOON_MS + MINUTE, [TOWN, TOWN])
    rows = [
        valid_trip,
        (*valid_trip[:3], [TOWN, (0.0, 0.0)]),
        (*valid_trip[:3], [TOWN, (float("nan"), TOWN[1])]),
        (1, NOON_MS, NOON_MS - MINUTE, [TOWN, TOWN]),
        (None, *valid_trip[1:]),
        (*valid_trip[:3], None),
        (*valid_trip[:3], []),
    ]
    features_df = anomalies.extract_trip_features(create_archive_df(spark, rows * 2))
    anomalies.fit_baselines(features_df, str(tmp_path / "norms"))
    ranked_df = anomalies.rank_anomalies(features_df, str(tmp_path / "norms")).orderBy(
        "review_rank"
    )
    *flagged, last = map(
        tuple, ranked_df.select("ride_id", "trait", "suspicion").collect()
    )
    assert flagged == [
        (2, "bad_position", "gps_fault"),
        (3, "bad_position", "gps_fault"),
        (4, "bad_duration", "meter_fraud"),
        (5, "missing_taxi", "meter_fraud"),
        (6, "too_few_stops", "gps_fault"),
        (7, "too_few_stops", "gps_fault"),
    ]
    assert (last[0], last[2]) == (1, None)
