"""Forecast daily demand for each area.

Log demand is the sum of a trend, yearly seasonality, a weekday effect and a decaying recent deviation.
The fit down-weights large residuals, so it is robust to 10x data entry errors. Areas are fitted in parallel,
and each series is bounded at one row per day. Forecasts are column expressions over the coefficients.
"""

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.dates import day_literal, date_spine_from
from gridledger.operators.groups import apply_per_group
from gridledger.operators.history import AREA, AREA_DAY_KEY
from gridledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_READINGS = 28

_DAYS_PER_YEAR = 365.25
_HARMONICS = (1, 2)
# Ridge penalties for the level, trend, sine and cosine of each harmonic, and weekday effects. They
# prevent overfitting seasonality to noise in short series.
_PENALTIES = np.array([1e-9, 0.3, 0.1, 0.1, 3.0, 3.0, *[0.2] * 7])
# Log residual at which a reading's weight drops to 0.5.
_OUTLIER_SCALE = 0.1
_IRLS_ITERATIONS = 3
# Daily decay factors for the recent deviation, and for the residual weights used to estimate it.
_PERSISTENCE, _MEMORY = 0.85, 0.7
# The z-score of an 80% interval, and the factor converting median absolute deviation to standard deviation.
_Z_80, _SIGMA_PER_MAD = 1.2816, 1.4826
# Horizon at which the forecast error variance is twice the residual variance.
_VARIANCE_DOUBLING_DAYS = 45

_MODEL_SCHEMA = """
    grid_id bigint, area string, readings bigint, last_date date, level double, trend double, wave array<double>,
    weekday_effects array<double>, departure double, spread double, latest_by_weekday array<double>"""


def fit(areas: DataFrame, cutoff: date) -> DataFrame:
    """Fit coefficients for each area with at least ``MIN_READINGS`` positive demand readings before ``cutoff``."""
    readings = areas.filter(
        (F.col("demand") > 0) & (F.col("report_date") < day_literal(cutoff))
    )
    readings = readings.select(*AREA_DAY_KEY, "demand")
    return apply_per_group(
        readings, AREA, _fit_series, _MODEL_SCHEMA, order=["report_date"]
    )


def forecast(model: DataFrame, start: date, days: int) -> DataFrame:
    """Return each modelled area's ``forecast`` and 80% prediction interval for ``days`` days from ``start``."""
    horizon = model.withColumn("forecast_date", date_spine_from(start, days))
    return horizon.select(
        *AREA, "forecast_date", "readings", *_prediction_columns("forecast_date")
    )


def backtest(areas: DataFrame, start: date, days: int) -> DataFrame:
    """Return holdout readings with the forecasts of a model fitted on data before ``start``.

    The ``baseline`` is seasonal naive: the latest training demand on the same weekday.
    """
    holdout = areas.filter(
        (F.col("demand") > 0)
        & F.datediff("report_date", day_literal(start)).between(0, days - 1)
    )
    baseline = F.get("latest_by_weekday", F.weekday("report_date")).alias("baseline")
    joined = holdout.join(fit(areas, start), list(AREA))
    return joined.select(
        *AREA_DAY_KEY,
        F.col("demand").alias("actual"),
        baseline,
        *_prediction_columns("report_date"),
    )


def backtest_errors(results: DataFrame) -> DataFrame:
    """Return each grid's median relative error for forecast and baseline, and its prediction interval coverage."""
    errors = [
        F.percentile_approx(F.abs(F.col(name) / F.col("actual") - 1), 0.5).alias(
            f"{name}_error"
        )
        for name in ("forecast", "baseline")
    ]
    coverage = F.avg(
        F.col("actual").between(F.col("low"), F.col("high")).cast("int")
    ).alias("in_range")
    return results.groupBy("grid_id").agg(
        F.count("*").alias("readings"), *errors, coverage
    )


def _prediction_columns(date_col: str) -> list[Column]:
    days_ahead = F.datediff(date_col, "last_date")
    angle = days_ahead * (2 * math.pi / _DAYS_PER_YEAR)
    fourier_terms = [
        func(angle * harmonic) for harmonic in _HARMONICS for func in (F.sin, F.cos)
    ]
    seasonality = sum(
        F.col("wave")[index] * term for index, term in enumerate(fourier_terms)
    )
    decay = F.pow(F.lit(_PERSISTENCE), days_ahead)
    # Cap trend extrapolation and interval growth at one year past the training data.
    capped_days = F.least(days_ahead, F.lit(_DAYS_PER_YEAR))
    trend = F.col("trend") * capped_days / _DAYS_PER_YEAR
    log_pred = (
        F.col("level")
        + trend
        + seasonality
        + F.get("weekday_effects", F.weekday(date_col))
        + F.col("departure") * decay
    )
    margin = F.col("spread") * _Z_80 * F.sqrt(1 + capped_days / _VARIANCE_DOUBLING_DAYS)
    return [
        F.exp(log_pred).alias("forecast"),
        F.exp(log_pred - margin).alias("low"),
        F.exp(log_pred + margin).alias("high"),
    ]


def _fit_series(series: pa.RecordBatch) -> pa.RecordBatch | None:
    if len(series) < MIN_READINGS:
        return None
    epoch_days = series["report_date"].cast(pa.int32()).to_numpy()
    demand = series["demand"].to_numpy()
    # The Unix epoch was a Thursday, and Monday is weekday 0.
    weekdays = (epoch_days + 3) % 7
    age_days = epoch_days[-1] - epoch_days
    years = -age_days / _DAYS_PER_YEAR
    fourier_terms = [
        func(2 * np.pi * harmonic * years)
        for harmonic in _HARMONICS
        for func in (np.sin, np.cos)
    ]
    design_matrix = np.column_stack(
        [np.ones(len(years)), years, *fourier_terms, np.eye(7)[weekdays]]
    )
    coefficients, residuals = _fit_robust_ridge(design_matrix, np.log(demand))

    # In-sample residuals understate out-of-sample error by roughly the ratio of coefficients to readings.
    optimism_correction = 1 + len(coefficients) / len(demand)
    latest_by_weekday = dict(zip(weekdays.tolist(), demand.tolist()))
    params = {
        "readings": len(demand),
        "last_date": series["report_date"][-1].as_py(),
        "level": coefficients[0],
        "trend": coefficients[1],
        "wave": coefficients[2:-7],
        "weekday_effects": coefficients[-7:],
        "departure": np.average(
            _clip_residuals(residuals),
            weights=_MEMORY**age_days * _cauchy_weights(residuals),
        ),
        "spread": np.median(np.abs(residuals)) * _SIGMA_PER_MAD * optimism_correction,
        "latest_by_weekday": [
            latest_by_weekday.get(weekday, demand[-1]) for weekday in range(7)
        ],
    }
    area_key = {name: series[name][:1] for name in AREA}
    return pa.record_batch(area_key | {name: [value] for name, value in params.items()})


def _fit_robust_ridge(
    design_matrix: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit iteratively reweighted ridge regression, starting from the median. Return coefficients and residuals."""
    # Residuals from the median still include seasonality, so the initial weights use a wider scale.
    weights = _cauchy_weights((target - np.median(target)) / 4)
    for _ in range(_IRLS_ITERATIONS):
        weighted = design_matrix.T * weights
        coefficients = np.linalg.solve(
            weighted @ design_matrix + np.diag(_PENALTIES), weighted @ target
        )
        residuals = target - design_matrix @ coefficients
        weights = _cauchy_weights(residuals)
    return coefficients, residuals


def _cauchy_weights(residuals: np.ndarray) -> np.ndarray:
    return 1 / (1 + (residuals / _OUTLIER_SCALE) ** 2)


def _clip_residuals(residuals: np.ndarray) -> np.ndarray:
    return np.clip(residuals, -3 * _OUTLIER_SCALE, 3 * _OUTLIER_SCALE)
