"""Validate fitted models against brute-force results, known parameters and holdout data."""

from collections import Counter
from dataclasses import replace
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from runrate import DEFAULT_CONFIG
from runrate.crosscheck import render_reference_sql
from runrate.functions.calendar import add_months_start
from runrate.keys import CURVE_KEYS
from runrate.models.decay import SCALE_RANGE, SHAPE_RANGE, fit_decay
from runrate.models.hazards import FEATURES
from runrate.models.propensity import score, train_propensity_model
from runrate.models.seasonality import forecast_seasonal
from runrate.models.uncertainty import fx_variance, signup_variance
from runrate.plans.budget.variants import budget_uncertainty_bands
from runrate.plans.customers.jobs import churn_risk_scores, trial_conversion_scores
from runrate.plans.retention.jobs import churn_hazard_ratios, fitted_curve_tails
from tests.building import make_df, make_subscription, values, write_tables
from tests.comparing import assert_tables_equal, query


def squared_error(curve, scale, shape):
    return np.square(
        np.exp(-((np.arange(1, len(curve) + 1) / scale) ** shape)) - curve
    ).sum(axis=-1)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def rows_of(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def test_fit_decay_recovers_known_parameters():
    scale, shape, error = fit_decay(np.exp(-((np.arange(1, 61) / 18) ** 0.7)))
    assert (scale, shape, error) == pytest.approx((18, 0.7, 0), rel=1e-3, abs=1e-6)


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_tail_fit_is_no_worse_than_grid_search(request, spark, data):
    data_dir = request.getfixturevalue(data)
    points = (
        query(data_dir, render_reference_sql("retention_curves", tail_months="0"))
        .to_pandas()
        .sort_values("month_index")
    )
    curves = {
        key: rates.to_numpy()
        for key, rates in points.groupby(list(CURVE_KEYS)).retention_curve_rate
        if len(rates) > 6
    }
    fits = fitted_curve_tails(spark, data_dir).collect()
    assert len(fits) == len(curves) > 0
    scales = np.geomspace(*SCALE_RANGE, 200)[:, None]
    for fit in fits:
        curve = curves[fit[: len(CURVE_KEYS)]]
        min_grid_error = min(
            squared_error(curve, scales, shape).min()
            for shape in np.geomspace(*SHAPE_RANGE, 200)
        )
        assert fit.squared_error == pytest.approx(
            squared_error(curve, fit.decay_scale, fit.decay_shape), abs=1e-9
        )
        assert fit.squared_error <= min_grid_error + 1e-5
        assert 0 <= fit.tail_rate <= fit.flat_rate == pytest.approx(curve[-1])


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_hazard_ratios_maximise_row_level_partial_likelihood(request, spark, data):
    data_dir = request.getfixturevalue(data)
    features_sql = ", ".join(
        f"if({condition}, 1, 0) AS {name}" for name, condition in FEATURES.items()
    )
    rows = query(
        data_dir,
        f"SELECT duration, churned, {features_sql} FROM ({render_reference_sql('survival_observations')})",
    ).to_pandas()
    x = rows[list(FEATURES)].to_numpy()
    duration = rows.duration.to_numpy()

    def log_likelihood(beta):
        risk = np.exp(x @ beta)
        return sum(
            np.log(risk[i] / risk[duration >= duration[i]].sum())
            for i in np.flatnonzero(rows.churned)
        )

    fitted = churn_hazard_ratios(spark, data_dir).collect()
    beta = np.log([row.hazard_ratio for row in fitted])
    gradient = [
        (log_likelihood(beta + step) - log_likelihood(beta - step)) / 2e-5
        for step in 1e-5 * np.eye(len(beta))
    ]
    assert gradient == pytest.approx([0] * len(beta), abs=1e-5)
    assert [row.subscriptions for row in fitted] == list(x.sum(axis=0))


@pytest.mark.parametrize(
    "rows", [[], [make_subscription(1, "2025-03-01"), make_subscription(2)]]
)
def test_constant_feature_has_null_hazard_ratio(spark, tmp_path, rows):
    fitted = churn_hazard_ratios(
        spark, write_tables(tmp_path, subscription_snapshots=rows)
    )
    assert [row.hazard_ratio for row in fitted.collect()] == [None] * len(FEATURES)


def test_seasonal_closed_form_matches_numpy_least_squares(spark):
    rng, first_month = Random(5), date(2022, 4, 1)
    sizes = [rng.choice([0, rng.randrange(500)]) for _ in range(36)]
    cohort_rows = [
        (None, add_months_start(first_month, offset), size)
        for offset, size in enumerate(sizes)
        if size
    ]
    cohorts = make_df(
        spark, "geo string, signup_cohort date, total_cohort_users bigint", cohort_rows
    )
    design = np.column_stack([np.eye(12)[np.arange(50) % 12], np.arange(50)])
    weights = np.linalg.lstsq(design[:36], np.log1p(sizes), rcond=None)[0]
    forecast = forecast_seasonal(
        cohorts, ["geo"], add_months_start(first_month, 35), horizon=14, years=3
    )
    assert values(forecast, "signups", "signup_cohort") == pytest.approx(
        np.expm1(design[36:] @ weights).clip(0)
    )


def test_propensity_model_converges_with_many_duplicate_examples(spark, tmp_path):
    # The baseline odds are 1:9, with an odds ratio of 3 for group 1 and 9 for group 2.
    examples = spark.range(3_000_000).selectExpr(
        "id % 3 AS kind", "int(id DIV 3 % 20 < array(2, 5, 10)[id % 3]) AS y"
    )
    train_propensity_model(examples, {"group": "kind"}, "y").save(
        str(tmp_path / "model")
    )
    scores = score(
        spark.range(3).selectExpr("id AS kind"),
        {"group": "kind"},
        str(tmp_path / "model"),
        "chance",
    )
    assert values(scores, "chance", "kind") == pytest.approx([0.1, 0.25, 0.5], abs=1e-3)


def test_propensity_model_fits_each_level_of_high_cardinality_feature(spark, tmp_path):
    # Each term has 60 examples: 10 convert for even-numbered terms and 50 for odd-numbered terms.
    examples = spark.range(5_500 * 60).selectExpr(
        "id DIV 60 AS term", "int(id % 60 < 10 + 40 * (term % 2)) AS y"
    )
    train_propensity_model(examples, {"term": "term"}, "y").save(
        str(tmp_path / "model")
    )
    scores = score(
        spark.range(5_501).selectExpr("id AS term"),
        {"term": "term"},
        str(tmp_path / "model"),
        "chance",
    )
    *seen, unseen = values(scores, "chance", "term")
    assert (
        max(seen[0::2]) < 0.45
        and min(seen[1::2]) > 0.55
        and unseen == pytest.approx(0.5)
    )


def test_churn_score_auc_and_calibration_on_holdout_snapshot(spark, medium):
    scores = churn_risk_scores(spark, medium).toPandas()
    assert scores.subscription_id.is_unique and len(scores) >= 1000
    assert roc_auc(scores.has_left, scores.churn_probability) >= 0.7
    assert scores.churn_probability.mean() == pytest.approx(
        scores.has_left.mean(), abs=0.04
    )


def test_churn_scores_have_no_future_data_leakage(spark, awkward, tmp_path):
    scoring_date = date(2025, 7, 17)
    snapshots = rows_of(awkward, "subscription_snapshots")
    point_in_time_dir = write_tables(
        tmp_path,
        subscription_snapshots=[
            row for row in snapshots if row["run_date"] <= scoring_date
        ],
        transaction_log=[
            row
            for row in rows_of(awkward, "transaction_log")
            if row["loaded_at"].date() <= scoring_date
        ],
    )
    scores = churn_risk_scores(spark, awkward)
    assert_tables_equal(
        scores.drop("has_left"),
        churn_risk_scores(spark, point_in_time_dir).drop("has_left"),
        absolute=1e-10,
    )

    active_rows = [
        row for row in snapshots if (row["status"] or "").strip().lower() == "active"
    ]
    retained_ids = {
        row["subscription_id"]
        for row in active_rows
        if row["run_date"] == DEFAULT_CONFIG.run_date
    }
    assert set(scores.select("subscription_id", "has_left").collect()) == {
        (row["subscription_id"], row["subscription_id"] not in retained_ids)
        for row in active_rows
        if row["run_date"] == scoring_date
        and row["customer_type"] in ("Subscription", "Donation")
    }


def test_conversion_score_auc_and_calibration_on_holdout_trials(spark, large):
    scores = trial_conversion_scores(spark, large)
    holdout_sql = f"FROM ({render_reference_sql('trial_outcomes')}) WHERE subscription_trial_end_date >= DATE '2025-01-01'"
    assert_tables_equal(
        scores.drop("conversion_probability"),
        query(large, f"SELECT subscription_id, converted {holdout_sql}"),
    )
    labelled = scores.where("converted IS NOT NULL").toPandas()
    assert roc_auc(labelled.converted, labelled.conversion_probability) >= 0.64
    assert labelled.conversion_probability.mean() == pytest.approx(
        labelled.converted.mean(), abs=0.04
    )


@pytest.mark.parametrize("failed_trials", [0, 8])
def test_trial_is_scored_without_past_conversions(spark, tmp_path, failed_trials):
    past_trials = [
        make_subscription(n, subscription_trial_end_date="2024-06-01")
        for n in range(failed_trials)
    ]
    active_trial = make_subscription(
        99, subscription_trial_end_date="2026-01-01", geo=None, term_id="never seen"
    )
    (trial,) = trial_conversion_scores(
        spark,
        write_tables(tmp_path, subscription_snapshots=[*past_trials, active_trial]),
    ).collect()
    assert trial.converted is None and 0 < trial.conversion_probability < 0.51


def test_uncertainty_bands_contain_budget_and_add_errors_in_quadrature(spark, awkward):
    bands = budget_uncertainty_bands(spark, awkward).toArrow()
    columns = ["calendar_month", "predicted_active_users", "gbp_revenue"]
    assert_tables_equal(
        bands.select(columns),
        query(awkward, render_reference_sql("monthly_budget")).select(columns),
    )
    bands_pdf = bands.to_pandas()
    for name, estimate in (
        ("users", bands_pdf.predicted_active_users),
        ("revenue", bands_pdf.gbp_revenue),
    ):
        assert estimate.between(
            bands_pdf[f"{name}_lower"], bands_pdf[f"{name}_upper"], inclusive="neither"
        ).all()
        error_components = bands_pdf.filter(like=f"{name}_error_")
        assert (error_components.max() > 0).all()
        np.testing.assert_allclose(
            np.sqrt(np.square(error_components).sum(axis=1)),
            bands_pdf[f"{name}_std_error"],
        )


def test_curve_and_total_standard_errors_match_monte_carlo_simulation(spark, tmp_path):
    # Of 400 historical subscribers, 100 churned in month 2 and 60 in month 3. Another 200 signed up last month.
    expiries = Counter(
        {"2020-03-10": 100, "2020-04-10": 60, "2022-01-10": 240}
    ).elements()
    historical = [
        make_subscription(n, expiry, start_date="2020-01-10")
        for n, expiry in enumerate(expiries)
    ]
    recent = [
        make_subscription(n, "2026-09-10", start_date="2025-09-10")
        for n in range(1000, 1200)
    ]
    config = replace(
        DEFAULT_CONFIG, withdrawn_terms=DEFAULT_CONFIG.terms_on_sale
    ).with_horizon(3)
    data_dir = write_tables(tmp_path, subscription_snapshots=historical + recent)
    december = max(budget_uncertainty_bands(spark, data_dir, config).collect())

    rng = np.random.default_rng(0)
    forecasts = 200 * rng.binomial(400, 0.6, 50_000) / 400
    outcomes = rng.binomial(200, 0.6, 50_000)
    assert december.predicted_active_users == pytest.approx(120)
    assert december.users_error_curves == pytest.approx(forecasts.std(), rel=0.02)
    assert december.users_std_error == pytest.approx(
        (forecasts - outcomes).std(), rel=0.02
    )


def test_uncertainty_bands_from_historical_snapshot_cover_actuals(spark, large):
    config = DEFAULT_CONFIG.rolled_to(date(2025, 4, 17)).with_horizon(6)
    actual = (
        query(large, render_reference_sql("cohort_panel"))
        .to_pandas()
        .groupby("calendar_month")
        .active_users.sum()
    )
    for band in budget_uncertainty_bands(spark, large, config).collect():
        assert (
            band.users_lower
            <= actual[band.calendar_month]
            <= band.users_upper
            < 2 * band.users_lower
        )


def test_signup_forecast_error_propagates_to_later_cohorts(spark):
    # The forecast was off by a factor of 2 after four months, so each month adds log(2) ** 2 / 4 to the variance.
    backtest = make_df(
        spark,
        "months_ahead int, forecast_signups bigint, actual_signups bigint",
        [(4, 99, 199)],
    )
    cohorts = [
        ("2025-11-01", cohort_no, users, 3 * users)
        for cohort_no, users in enumerate((1000, 30, 50))
    ]
    exposure = make_df(
        spark,
        "calendar_month date, new_cohort_no int, users double, revenue double",
        cohorts,
    )
    actual = (
        signup_variance(exposure, backtest)
        .selectExpr("sum(users_variance)", "sum(revenue_variance)")
        .first()
    )
    expected = np.log(2) ** 2 / 4 * (80**2 + 50**2)
    assert tuple(actual) == pytest.approx((expected, 9 * expected))


def test_fx_variance_grows_with_horizon_and_is_zero_for_gbp(spark):
    history = [
        ("2025-08-01", 0.8),
        ("2025-09-01", 0.88),
        ("2025-10-01", 0.8),
        ("2025-11-01", 5.0),
    ]
    quotes = [
        row for day, rate in history for row in ((day, "EUR", rate), (day, "GBP", 1.0))
    ]
    rates = make_df(
        spark, "rate_date date, currency_code string, gbp_conversion double", quotes
    )
    revenue_rows = [
        (month, currency, 100.0)
        for month in ("2025-10-01", "2026-02-01")
        for currency in ("EUR", "GBP")
    ]
    exposure = make_df(
        spark,
        "calendar_month date, payment_currency string, revenue double",
        revenue_rows,
    )
    actual = fx_variance(exposure, rates, DEFAULT_CONFIG.run_date)
    assert values(actual, "revenue_variance", "calendar_month") == pytest.approx(
        [0, 4 * (100 * np.log(1.1)) ** 2]
    )
