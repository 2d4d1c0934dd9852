"""Minimum covariance determinant (MCD) estimates per group (Rousseeuw and Van Driessen, 1999), fitted on all rows.

A concentration step (C-step) selects the fraction of a group's points nearest to the current estimate and computes
their mean and covariance, which lowers the determinant. Spark runs a step for all groups in one pass: it aggregates
moments by group and narrow distance band, and the bands are then accumulated in order of increasing distance. Python
receives only a few hundred bands per group, regardless of its row count.

A feature that is zero for most points would make the covariance singular and every other point an outlier. Each
feature therefore has an initial scale that regularizes the covariance during the C-steps. The final estimate omits
this term: it is the inliers' own covariance, inflated only for features that are mostly zero or constant, and only
as much as the inliers with nonzero values for that feature require.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from platewatch.functions.columns import with_exprs, named, select_exprs
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.storage.scratch import materialize

# The final estimate is fitted on all points within this distance quantile of the raw MCD estimate.
REWEIGHTING_QUANTILE = 0.975

_BANDS_PER_E_FOLD = 32
# C-steps stop when no group's log-determinant decreases by more than this.
_CONVERGENCE_TOLERANCE = 0.02
_VECTOR_TYPE = pa.list_(pa.float64())
_MODEL_SCHEMA = pa.schema(
    {
        "stratum": pa.string(),
        "model": pa.struct(
            {
                "centre": _VECTOR_TYPE,
                "whitening": _VECTOR_TYPE,
                "log_determinant": pa.float64(),
            }
        ),
        "gain": pa.float64(),
    }
)


class RobustModels:
    """Robust centre and covariance estimates of ``features`` (SQL expression to initial scale) by ``group_cols``.

    Feature vectors are deduplicated so that duplicates cannot dominate the fit. A group with fewer than
    ``min_points`` falls back to its parent group, which drops the last grouping column, and ultimately to the global
    estimate. Null is a regular group value. ``tail`` is the fraction of normally distributed points expected beyond
    ``mahalanobis_threshold``.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Mapping[str, float],
        group_cols: Sequence[str],
        *,
        support: float = 0.6,
        min_points: int = 50,
        max_steps: int = 10,
        tail: float = 1e-5,
    ) -> None:
        self._tail = tail
        self._vector = (
            f"array({', '.join(f'CAST({feature} AS DOUBLE)' for feature in features)})"
        )
        self._spreads = np.array(list(features.values()), float)
        self._triangle = list(zip(*np.tril_indices(len(features))))
        group_exprs = [f"CAST({column} AS STRING)" for column in group_cols]
        self._strata = [
            f"to_json(array({', '.join(group_exprs[:depth])}))"
            for depth in range(len(group_cols), 0, -1)
        ]
        self._strata.append("'[]'")

        exploded_df = select_exprs(
            df, x=self._vector, stratum=f"explode(array({', '.join(self._strata)}))"
        )
        points_df = materialize(exploded_df.distinct(), "points")
        models_df = materialize(self._medians(points_df, min_points), "models")
        for _ in range(max_steps):
            models_df = self._refit(points_df, models_df, support)
            if models_df.where(f"gain > {_CONVERGENCE_TOLERANCE}").isEmpty():
                break
        self.models = self._refit(points_df, models_df, support=None).drop("gain")

    def with_distance(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add each row's Mahalanobis ``distance``, or null if there were too few points even for a global estimate."""
        depths = range(len(self._strata))
        key_cols = [f"_stratum{depth}" for depth in depths]
        model_cols = [f"_model{depth}" for depth in depths]
        lookups = [
            Lookup(
                self.models.where(f"json_array_length(stratum) = {length}").toDF(
                    key_col, model_col
                ),
                [key_col],
            )
            for length, key_col, model_col in zip(
                reversed(depths), key_cols, model_cols
            )
        ]
        joined_df = join_lookups(
            with_exprs(df, **dict(zip(key_cols, self._strata))),
            *lookups,
            spread_by=spread_by,
        )
        resolved_df = with_exprs(
            joined_df, _x=self._vector, _model=f"coalesce({', '.join(model_cols)})"
        )
        distance_expr = f"sqrt({self._squared_distance('_x', '_model')})"
        return with_exprs(resolved_df, distance=distance_expr).drop(
            *key_cols, *model_cols, "_x", "_model"
        )

    def _squared_distance(self, vector_col: str, model_col: str) -> str:
        terms_by_axis = [[] for _ in self._spreads]
        for index, (axis, feature) in enumerate(self._triangle):
            terms_by_axis[axis].append(
                f"{model_col}.whitening[{index}] * ({vector_col}[{feature}] - {model_col}.centre[{feature}])"
            )
        return " + ".join(f"pow({' + '.join(terms)}, 2)" for terms in terms_by_axis)

    def _medians(self, points_df: DataFrame, min_points: int) -> DataFrame:
        """Initialize diagonal models at the coordinate-wise median, quantizing to keep aggregation state small."""
        grid_steps = enumerate(self._spreads / 4)
        centre = ", ".join(
            f"median(rint(x[{feature}] / {step}D)) * {step}D"
            for feature, step in grid_steps
        )
        whitening = ", ".join(
            f"{(axis == feature) / self._spreads[axis]}D"
            for axis, feature in self._triangle
        )
        model_expr = f"struct(array({centre}) AS centre, array({whitening}) AS whitening, double('inf') AS log_determinant)"
        initial_models_df = points_df.groupBy("stratum").agg(
            *named(model=model_expr, points="count(*)")
        )
        return initial_models_df.where(f"points >= {min_points}").drop("points")

    def _bands(self, points_df: DataFrame, models_df: DataFrame) -> DataFrame:
        """Aggregate moments by stratum and distance band. Band 0 starts at the reweighting quantile."""
        n_features = len(self._spreads)
        cutoff = chi_square_quantile(REWEIGHTING_QUANTILE, n_features)
        band_expr = f"floor({_BANDS_PER_E_FOLD} * ln(({self._squared_distance('x', 'model')} + 0.01D) / {cutoff + 0.01}D))"
        joined_df = join_lookups(
            points_df, Lookup(models_df.drop("gain"), ["stratum"]), spread_by=["x"]
        )
        moment_terms = [
            "1D",
            *(f"x[{feature}]" for feature in range(n_features)),
            *(f"x[{a}] * x[{b}]" for a, b in self._triangle),
        ]
        moment_terms += [f"double(x[{feature}] <> 0)" for feature in range(n_features)]
        grouped = with_exprs(
            joined_df.where("model IS NOT NULL"), band=band_expr
        ).groupBy("stratum", "band", "model.log_determinant")
        return grouped.agg(
            *named(
                moments=f"array({', '.join(f'sum({term})' for term in moment_terms)})"
            )
        )

    def _refit(
        self, points_df: DataFrame, models_df: DataFrame, support: float | None
    ) -> DataFrame:
        """Refit on the nearest ``support`` fraction of points or, if None, on those within the reweighting quantile."""
        scales = self._spreads
        n_features = len(self._spreads)
        tail = self._tail
        inlier_fraction = support or REWEIGHTING_QUANTILE
        # Truncating a normal distribution shrinks its covariance by this factor.
        consistency_factor = inlier_fraction / chi_square_cdf(
            chi_square_quantile(inlier_fraction, n_features), n_features + 2
        )

        def fit_stratum(bands: pa.Table) -> pa.Table:
            bands = bands.sort_by("band")
            moments = np.array(bands["moments"].to_pylist())
            weights = bands["band"].to_numpy() < 0
            if support:
                counts = moments[:, 0]
                weights = np.clip(
                    (support * counts.sum() - (np.cumsum(counts) - counts)) / counts,
                    0,
                    1,
                )
            model = _model_from_moments(
                weights @ moments, consistency_factor, scales, None if support else tail
            )
            gain = bands["log_determinant"][0].as_py() - model["log_determinant"]
            return pa.table(
                [bands["stratum"][:1], [model], [gain]], schema=_MODEL_SCHEMA
            )

        bands_by_stratum = self._bands(points_df, models_df).groupBy("stratum")
        return materialize(
            bands_by_stratum.applyInArrow(
                fit_stratum, from_arrow_schema(_MODEL_SCHEMA)
            ),
            "models",
        )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    terms = range(int(half_value + 12 * math.sqrt(half_value)) + 40)
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def mahalanobis_threshold(tail: float, dof: int) -> float:
    """Return the Mahalanobis distance that a multivariate normal point exceeds with probability ``tail``."""
    return math.sqrt(chi_square_quantile(1 - tail, dof))


def _model_from_moments(
    moments: np.ndarray,
    consistency_factor: float,
    scales: np.ndarray,
    tail: float | None,
) -> dict:
    """Compute the final estimate if ``tail`` is given, otherwise a C-step estimate."""
    n_features = len(scales)
    tril_indices = np.tril_indices(len(scales))
    centre = moments[1 : n_features + 1] / moments[0]
    second_moments = np.zeros((n_features, n_features))
    second_moments[tril_indices] = second_moments.T[tril_indices] = (
        moments[n_features + 1 : -n_features] / moments[0]
    )
    covariance = consistency_factor * (second_moments - np.outer(centre, centre))
    regularization = scales**2
    if tail is not None:
        # Zeros carry no information about the range of nonzero values, so only the latter set the variance floor.
        # The initial scale acts as one pseudo-observation, which keeps the covariance nonsingular and only
        # dominates when almost no point has a nonzero value.
        n_points = moments[0]
        n_nonzero = moments[-n_features:]
        nonzero_mean = n_points * centre / np.maximum(n_nonzero, 1)
        nonzero_std = np.sqrt(
            (
                n_points * np.diag(second_moments)
                - n_nonzero * nonzero_mean**2
                + scales**2
            )
            / (n_nonzero + 1)
        )
        min_std = (
            np.abs(nonzero_mean - centre) - NormalDist().inv_cdf(tail) * nonzero_std
        ) / mahalanobis_threshold(tail, n_features)
        regularization = np.maximum(
            min_std**2 - np.diag(covariance), scales**2 / n_points
        )
    cholesky_factor = np.linalg.cholesky(covariance + np.diag(regularization))
    return {
        "centre": centre.tolist(),
        "whitening": np.linalg.inv(cholesky_factor)[tril_indices].tolist(),
        "log_determinant": 2 * float(np.log(np.diag(cholesky_factor)).sum()),
    }
