"""Fit a Weibull decay to each retention curve, as a more conservative alternative to a flat tail."""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf, size

from runrate.keys import CURVE_KEYS
from runrate.operators.survival import collect_curve_arrays

SCALE_RANGE = (0.1, 1000.0)
SHAPE_RANGE = (0.1, 5.0)

_GRID_POINTS = 25
_REFINEMENTS = 4

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_tails(
    curves: DataFrame,
    tail_months: int,
    min_months: int = 6,
    keys: Sequence[str] = CURVE_KEYS,
) -> DataFrame:
    """Fit exp(-((t + 1) / scale) ** shape) to each curve that was observed for at least `min_months`.

    `curves` must not already include an extrapolated tail. `tail_rate` is the retention after another
    `tail_months`, extrapolated from the last observed value using the fitted decay.
    """

    @pandas_udf("decay_scale double, decay_shape double, squared_error double")
    def fit_decay_udf(curve: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(fit_decay, curve),
            columns=["decay_scale", "decay_shape", "squared_error"],
        )

    def build_decay_sql(months_ahead: int) -> str:
        return f"exp(-pow((observed_months + {months_ahead} + 1) / decay_scale, decay_shape))"

    return (
        collect_curve_arrays(curves, keys)
        .withColumn("observed_months", size("curve") - 1)
        .where(col("observed_months") >= min_months)
        .withColumn("fit", fit_decay_udf("curve"))
        .selectExpr(
            *keys, "observed_months", "curve[observed_months] AS flat_rate", "fit.*"
        )
        .selectExpr(
            "*",
            f"flat_rate * coalesce(try_divide({build_decay_sql(tail_months)}, {build_decay_sql(0)}), 0) AS tail_rate",
        )
    )


def fit_decay(curve: np.ndarray) -> tuple[float, float, float]:
    """Return the least-squares scale and shape within their allowed ranges, and the residual sum of squares.

    The loss surface has a narrow, curved valley, so the scale is optimised separately for each candidate
    shape before the shape grid is refined around the best one.
    """
    months = np.arange(1.0, len(curve) + 1)
    shapes = np.geomspace(*SHAPE_RANGE, _GRID_POINTS)
    for _ in range(_REFINEMENTS):
        scales, errors = zip(
            *(_fit_scale(curve, months, shape) for shape in shapes), strict=True
        )
        best_idx = int(np.argmin(errors))
        result = scales[best_idx], shapes[best_idx], errors[best_idx]
        shapes = _refine_grid(shapes, best_idx)
    return result


def _fit_scale(
    curve: np.ndarray, months: np.ndarray, shape: float
) -> tuple[float, float]:
    scales = np.geomspace(*SCALE_RANGE, _GRID_POINTS)
    months_pow_shape = months**shape
    for _ in range(_REFINEMENTS):
        errors = np.square(
            np.exp(-np.outer(scales**-shape, months_pow_shape)) - curve
        ).sum(axis=1)
        best_idx = int(errors.argmin())
        result = scales[best_idx], errors[best_idx]
        scales = _refine_grid(scales, best_idx)
    return result


def _refine_grid(grid: np.ndarray, best_idx: int) -> np.ndarray:
    return np.linspace(
        grid[max(best_idx - 1, 0)], grid[min(best_idx + 1, len(grid) - 1)], len(grid)
    )
