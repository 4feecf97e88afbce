"""Proportional hazards regression (Cox, 1972) with Breslow's method for ties."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

# Binary subscription features as SQL predicates. Null is treated as false.
FEATURES = {
    "geo_eur": "geo = 'EUR'",
    "geo_us": "geo = 'US'",
    "geo_row": "geo = 'ROW'",
    "has_trial": "trial_duration_months > 0",
    "annual": "term_cadence = 'year'",
}

_MAX_STEPS = 100
_TOLERANCE = 1e-12
_RESULT_SCHEMA = pa.schema(
    {"feature": pa.string(), "subscriptions": pa.int64(), "hazard_ratio": pa.float64()}
)


def fit_hazard_ratios(
    lifetimes: DataFrame, features: Mapping[str, str] = FEATURES
) -> DataFrame:
    """Estimate the churn hazard ratio for each feature. Constant features get a null ratio.

    The likelihood depends only on the counts per feature combination and duration in months, so a single
    aggregation reduces the solver's input to a few thousand values.
    """
    flags = (
        expr(f"if({condition}, 1, 0) AS `{name}`")
        for name, condition in features.items()
    )
    groups = (
        lifetimes.groupBy("duration", *flags)
        .agg(count("*"), F.sum("churned"))
        .collect()
    )
    table = np.array(sorted(groups), dtype=float).reshape(-1, len(features) + 3)
    duration = table[:, 0]
    x = table[:, 1:-2]
    counts = table[:, -2]
    events = table[:, -1]

    feature_counts = counts @ x
    has_variance = (feature_counts > 0) & (feature_counts < counts.sum())
    ratios = np.ones(len(features))
    if has_variance.any():
        ratios[has_variance] = np.exp(
            _maximise_likelihood(duration, x[:, has_variance], counts, events)
        )
    columns = [
        list(features),
        feature_counts.astype("int64"),
        pa.array(ratios, mask=~has_variance),
    ]
    return lifetimes.sparkSession.createDataFrame(
        pa.table(columns, schema=_RESULT_SCHEMA)
    )


def _maximise_likelihood(
    duration: np.ndarray, x: np.ndarray, counts: np.ndarray, events: np.ndarray
) -> np.ndarray:
    """Run Newton's method on groups sorted by duration, capping the step size at 1 to avoid overshooting."""
    risk_set_start = np.searchsorted(duration, duration)

    def sum_over_risk_set(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1], axis=0)[::-1][risk_set_start]

    outer_products = x[:, :, None] * x[:, None, :]
    beta = np.zeros(x.shape[1])
    for _ in range(_MAX_STEPS):
        risk = counts * np.exp(x @ beta)
        total_risk = sum_over_risk_set(risk)
        mean = sum_over_risk_set(risk[:, None] * x) / total_risk[:, None]
        second_moment = (
            sum_over_risk_set(risk[:, None, None] * outer_products)
            / total_risk[:, None, None]
        )
        information = np.tensordot(
            events, second_moment - mean[:, :, None] * mean[:, None, :], axes=1
        )
        step = np.linalg.lstsq(information, events @ (x - mean), rcond=None)[0]
        step_norm = np.abs(step).max()
        beta += step / max(step_norm, 1.0)
        if step_norm < _TOLERANCE:
            break
    return beta
