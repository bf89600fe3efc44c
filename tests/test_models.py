"""Test that the models beat their baselines on holdout data, avoid data leakage and handle edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from forecourt.defaults import TRAINING_CUTOFF
from forecourt.models.anomalies import sale_anomaly_scores
from forecourt.models.demand import demand_forecast
from forecourt.models.financing import financing_propensity
from forecourt.models.prices import price_model
from forecourt.models.recommendations import model_recommendations
from forecourt.models.segments import buyer_segments
from forecourt.plain_sql import load_sql
from forecourt.schemas import SHOP_TABLES
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
)
from tests.tables import SUNDAY, TINY_SHOP, read_rows


@pytest.fixture(scope="module")
def tampered_dir(medium_dir, make_data):
    """Copy the medium dataset, marking orders from 3 June onward as financed and scaling quantities and amounts."""
    tables = {table.name: read_rows(medium_dir, table.name) for table in SHOP_TABLES}
    holdout_ids = {
        row[0] for row in tables["car_orders"] if row[1] and row[1] >= date(2024, 6, 3)
    }
    orders = [
        (*row[:3], row[3] and row[3] * 3) if row[0] in holdout_ids else row
        for row in tables["car_orders"]
    ]
    details = [
        (*row[:2], "financing", row[3] * 7, row[4]) if row[1] in holdout_ids else row
        for row in tables["order_detail"]
    ]
    return make_data(**tables | {"car_orders": orders, "order_detail": details})


def test_forecast_beats_mean_baseline_without_leakage(spark, medium_dir, tampered_dir):
    result = demand_forecast(spark, medium_dir)
    assert_matches_sql(result.drop("forecast"), medium_dir, load_sql("demand_baseline"))
    daily = result.toPandas()
    assert set(daily.groupby("make").size()) == {28} and daily.forecast.min() >= 0
    assert ((daily.forecast - daily.actual) ** 2).sum() < (
        (daily.baseline - daily.actual) ** 2
    ).sum()
    assert_same_rows(
        to_sorted_rows(demand_forecast(spark, tampered_dir).drop("actual")),
        to_sorted_rows(result.drop("actual")),
    )


def make_seasonal_shop(make_data, history_days, *extra_orders):
    """Build a dataset with doubled Saturday demand, covering `history_days` of history plus the forecast horizon."""
    rng = np.random.default_rng(0)
    days = [date(2024, 6, 3) + timedelta(days=n) for n in range(-history_days, 28)]
    orders = [
        (day, 1, 1)
        for day in days
        for _ in range(rng.poisson(80 if day.weekday() == 5 else 40))
    ]
    return make_data(
        **TINY_SHOP
        | {
            "car_orders": [
                (n, *order) for n, order in enumerate([*orders, *extra_orders])
            ]
        }
    )


@pytest.mark.parametrize("history_days", [35, 55])
def test_forecast_beats_mean_baseline_with_short_history(
    spark, make_data, history_days
):
    daily = demand_forecast(
        spark, make_seasonal_shop(make_data, history_days)
    ).toPandas()
    assert ((daily.forecast - daily.actual) ** 2).sum() < 0.5 * (
        (daily.baseline - daily.actual) ** 2
    ).sum()


def test_forecast_is_stable_across_two_year_history_boundary(spark, make_data):
    data_dirs = (
        make_seasonal_shop(
            make_data, 60, (date(2024, 6, 3) - timedelta(days=age), 1, 1)
        )
        for age in (730, 731)
    )
    before, after = (
        demand_forecast(spark, data_dir).toPandas().forecast.sum()
        for data_dir in data_dirs
    )
    assert after == pytest.approx(before, rel=0.01)
    assert after == pytest.approx(4 * 320, rel=0.25)


def test_price_model_halves_median_baseline_error_without_leakage(
    spark, medium_dir, tampered_dir
):
    result = price_model(spark, medium_dir)
    priced_sql = load_sql("priced_orders")
    priced_sql = (
        f"SELECT * FROM ({priced_sql}) WHERE product_id IN (SELECT id FROM products)"
    )
    holdout_sql = f"SELECT * EXCLUDE order_date FROM ({priced_sql}) WHERE order_date >= '{TRAINING_CUTOFF}'"
    assert_matches_sql(result.drop("predicted_price"), medium_dir, holdout_sql)

    [(median,)] = to_sorted_rows(
        run_sql(
            medium_dir,
            f"SELECT median(unit_price) FROM ({priced_sql}) WHERE order_date < '{TRAINING_CUTOFF}'",
        )
    )
    orders = result.toPandas()
    assert (orders.predicted_price / orders.unit_price - 1).abs().median() <= (
        median / orders.unit_price - 1
    ).abs().median() / 2
    assert_same_rows(
        to_sorted_rows(price_model(spark, tampered_dir).drop("unit_price")),
        to_sorted_rows(result.drop("unit_price")),
    )


def test_financing_propensity_meets_auc_and_calibration_without_label_leakage(
    spark, medium_dir, make_data
):
    result = financing_propensity(spark, medium_dir)
    sales = result.toPandas()
    positives = sales.financed.sum()
    negatives = (~sales.financed).sum()
    auc = (
        sales.probability.rank()[sales.financed].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.62
    assert sales.probability.mean() == pytest.approx(sales.financed.mean(), abs=0.05)

    tables = {table.name: read_rows(medium_dir, table.name) for table in SHOP_TABLES}
    holdout_ids = set(sales.detail_id)
    tables["order_detail"] = [
        (*row[:2], "cash", *row[3:]) if row[0] in holdout_ids else row
        for row in tables["order_detail"]
    ]
    assert_same_rows(
        to_sorted_rows(
            financing_propensity(spark, make_data(**tables)).drop("financed")
        ),
        to_sorted_rows(result.drop("financed")),
    )


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_segments_are_compact_and_converged(request, spark, data):
    data_dir = request.getfixturevalue(data)
    result = buyer_segments(spark, data_dir)
    assert_matches_sql(result.drop("segment"), data_dir, load_sql("buyer_activity"))

    buyers = result.toPandas()
    log_rfm = np.log1p(
        buyers[["recency_days", "order_count", "revenue"]].clip(lower=0).to_numpy(float)
    )
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    segments = buyers.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("details", [1, 3])
def test_each_buyer_gets_own_segment_when_fewer_buyers_than_segments(
    spark, make_data, details
):
    data_dir = make_data(
        **TINY_SHOP | {"order_detail": TINY_SHOP["order_detail"][:details]}
    )
    segments = to_sorted_rows(buyer_segments(spark, data_dir).select("segment"))
    assert segments == [(i,) for i in range(len(segments))]


def read_purchases(data_dir):
    """Return purchase counts per buyer and car model, split into before and on or after the training cutoff."""
    query = """
        SELECT user_id, o.created_at, make, model
        FROM order_detail d JOIN car_orders o ON o.id = d.order_id JOIN products p ON p.id = o.product_id
        WHERE o.created_at NOT NULL AND make NOT NULL AND model NOT NULL"""
    train = defaultdict(Counter)
    holdout = defaultdict(Counter)
    for user_id, day, make, model in to_sorted_rows(run_sql(data_dir, query)):
        (train if day < TRAINING_CUTOFF else holdout)[user_id][make, model] += 1
    return train, holdout


def collect_recommendations(spark, data_dir):
    recommendations = defaultdict(list)
    for user_id, rank, make, model in to_sorted_rows(
        model_recommendations(spark, data_dir)
    ):
        recommendations[user_id].append((make, model))
        assert rank == len(recommendations[user_id])
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    (train, holdout), recommendations = read_purchases(
        medium_dir
    ), collect_recommendations(spark, medium_dir)
    buyer_counts = Counter(model for models in train.values() for model in models)
    best_sellers = sorted(buyer_counts, key=lambda model: (-buyer_counts[model], model))
    baseline = {
        user: [model for model in best_sellers if model not in models][:5]
        for user, models in train.items()
    }

    def count_hits(recommended):
        return sum(
            any(model in holdout[user] for model in recommended[user]) for user in train
        )

    assert all(
        len(set(recommendations[user]) - models.keys()) == len(baseline[user])
        for user, models in train.items()
    )
    assert count_hits(recommendations) > count_hits(baseline)


def test_recommendations_match_brute_force_scoring(spark, odd_dir):
    (train, _), recommendations = read_purchases(odd_dir), collect_recommendations(
        spark, odd_dir
    )
    buyer_counts = Counter(model for models in train.values() for model in models)
    make_counts = Counter(make for make, _ in buyer_counts.elements())
    for user, models in train.items():
        user_make_counts = Counter(make for make, _ in models.elements())
        scores = {
            (make, model): (
                user_make_counts[make] + 3 * make_counts[make] / buyer_counts.total()
            )
            * count
            / make_counts[make]
            for (make, model), count in buyer_counts.items()
            if (make, model) not in models
        }
        assert [scores[model] for model in recommendations[user]] == pytest.approx(
            sorted(scores.values(), reverse=True)[:5]
        )


def test_injected_anomalies_score_highest_with_expected_reasons(spark, make_data):
    sales = [(1, 20_000 + 10 * i, "card") for i in range(400)]
    # Synthetic anomalies: a total inflated 100x, a multi-car order and an unseen payment method.
    sales += [(1, 2_000_000, "card"), (2, 44_000, "card"), (1, 22_000, "seashells")]
    orders = [(i, SUNDAY, 1, quantity) for i, (quantity, _, _) in enumerate(sales)]
    details = [
        (i, i, payment, amount, 21) for i, (_, amount, payment) in enumerate(sales)
    ]
    scores = sale_anomaly_scores(
        spark, make_data(**TINY_SHOP | {"car_orders": orders, "order_detail": details})
    )
    top_anomalies = (
        scores.orderBy(scores.score.desc()).limit(3).select("detail_id", "main_reason")
    )
    assert to_sorted_rows(top_anomalies) == [
        (400, "price"),
        (401, "quantity"),
        (402, "payment"),
    ]


def test_single_sale_product_is_scored_against_car_model_price(spark, make_data):
    products = [(i, "Saloon", None, 11, "Arvelo", "Tessary", 2020) for i in (1, 2, 3)]
    # Synthetic anomaly: product 2 has a single sale, at 100x the price of its car model.
    sales = [(2, 2_000_000), (3, 20_100), *((1, 20_000 + 10 * i) for i in range(40))]
    orders = [(i, SUNDAY, product_id, 1) for i, (product_id, _) in enumerate(sales)]
    details = [(i, i, "card", amount, 21) for i, (_, amount) in enumerate(sales)]
    scores = sale_anomaly_scores(
        spark, make_data(products=products, car_orders=orders, order_detail=details)
    )
    outlier_score, *other_scores = (
        score for _, score in to_sorted_rows(scores.select("detail_id", "price_score"))
    )
    assert outlier_score > 10 and max(other_scores) < 0.5


@pytest.mark.parametrize(
    ("job", "column", "highest"),
    [
        (demand_forecast, "forecast", math.inf),
        (price_model, "predicted_price", math.inf),
        (financing_propensity, "probability", 1),
        (buyer_segments, "segment", 4),
        (model_recommendations, "pick_no", 5),
        (sale_anomaly_scores, "score", math.inf),
    ],
)
def test_models_return_finite_values_on_edge_cases_and_no_rows_on_empty_input(
    spark, odd_dir, empty_dir, job, column, highest
):
    values = [value for (value,) in to_sorted_rows(job(spark, odd_dir).select(column))]
    assert values and all(
        math.isfinite(value) and 0 <= value <= highest for value in values
    )
    assert job(spark, empty_dir).isEmpty()
