"""Fleet-wide linear models. Spark aggregates rows into a covariance matrix; only the solve runs on the driver."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, count, expr, inline, lit, struct

from plantseries.functions.columns import column
from plantseries.functions.numbers import total, varies

# Components with less than this fraction of the largest variance are treated as exact collinearity.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Spread:
    """Column means, standard deviations and correlations. The last two are 0 for a constant column."""

    names: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray
    correlations: np.ndarray

    @classmethod
    def measure(cls, df: DataFrame, columns: Sequence[str]) -> "Spread | None":
        """Compute the statistics in two passes, imputing nulls with the column mean. Return ``None`` if ``df`` is empty."""
        n_columns = len(columns)
        n_rows, means, has_variance = df.agg(
            count("*"),
            array(*(coalesce(avg(column(name)), lit(0.0)) for name in columns)),
            array(*map(varies, columns)),
        ).first()
        if n_rows == 0:
            return None

        centred = df.select(_centre_columns(columns, means))
        upper_triangle = np.triu_indices(n_columns)
        covariances = np.zeros((n_columns, n_columns))
        covariances[upper_triangle] = centred.selectExpr(
            *(f"sum(c{i} * c{j})" for i, j in zip(*upper_triangle))
        ).first()
        covariances = (
            (covariances + np.triu(covariances, 1).T)
            / n_rows
            * np.outer(has_variance, has_variance)
        )
        stddevs = np.sqrt(np.diag(covariances))
        scales = _safe_reciprocal(stddevs)
        return cls(
            tuple(columns),
            np.array(means),
            stddevs,
            covariances * np.outer(scales, scales),
        )

    def distances_from_main_axes(
        self, df: DataFrame, keys: Sequence[str], n_components: int
    ) -> DataFrame:
        """Compute each standardised row's squared PCA reconstruction error (``score``) using the top ``n_components``.

        This is the squared norm of its projection onto the remaining components, so it is never negative.
        """
        _, eigenvectors = np.linalg.eigh(self.correlations)
        minor_components = eigenvectors.T[
            : max(len(self.names) - n_components, 0)
        ] * _safe_reciprocal(self.deviations)
        projections = [
            " + ".join(f"c{i} * {weight!r}D" for i, weight in enumerate(component))
            for component in minor_components.tolist()
        ]
        score = total(
            [lit(0.0), *(F.pow(expr(projection), 2) for projection in projections)]
        )
        return df.select(
            *keys, *_centre_columns(self.names, self.means.tolist())
        ).select(*keys, score.alias("score"))


@dataclass(frozen=True)
class LinearModel:
    """A least-squares linear model. Missing inputs are imputed with ``means``."""

    intercept: float
    coefficients: dict[str, float]
    means: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, inputs: Sequence[str]
    ) -> "LinearModel | None":
        """Regress ``target`` on an intercept and ``inputs``, which may be collinear. Return ``None`` if ``df`` is empty."""
        stats = Spread.measure(df, [*inputs, target])
        if stats is None:
            return None
        input_correlations = stats.correlations[:-1, :-1]
        target_correlations = stats.correlations[:-1, -1]
        standardised_weights = np.linalg.lstsq(
            input_correlations, target_correlations, rcond=_RANK_TOLERANCE
        )[0]
        weights = (
            standardised_weights
            * stats.deviations[-1]
            * _safe_reciprocal(stats.deviations[:-1])
        )
        intercept = float(stats.means[-1] - weights @ stats.means[:-1])
        return cls(
            intercept,
            dict(zip(inputs, weights.tolist())),
            dict(zip(inputs, stats.means.tolist())),
        )

    def prediction(self) -> Column:
        """Return a column expression for the model's prediction."""
        terms = [
            coalesce(column(name), lit(self.means[name])) * weight
            for name, weight in self.coefficients.items()
        ]
        return total([lit(self.intercept), *terms])

    def terms(self) -> Column:
        """Explode into one row per ``term``, with its ``coefficient`` and the ``mean`` of its input."""
        weights = {"intercept": self.intercept, **self.coefficients}
        term_structs = [
            struct(
                lit(name).alias("term"),
                lit(weight).alias("coefficient"),
                lit(self.means.get(name)).cast("double").alias("mean"),
            )
            for name, weight in weights.items()
        ]
        return inline(array(*term_structs))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model's terms as a Parquet table."""
        spark.range(1, numPartitions=1).select(self.terms()).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        rows = (
            spark.read.schema("term STRING, coefficient DOUBLE, mean DOUBLE")
            .parquet(path)
            .collect()
        )
        input_rows = [row for row in rows if row.mean is not None]
        (intercept,) = (row.coefficient for row in rows if row.mean is None)
        return cls(
            intercept,
            {row.term: row.coefficient for row in input_rows},
            {row.term: row.mean for row in input_rows},
        )


def _centre_columns(columns: Sequence[str], means: Sequence[float]) -> list[Column]:
    """Return the mean-centred columns, aliased ``c0``, ``c1`` and so on, with nulls filled with 0."""
    return [
        coalesce(column(name) - means[i], lit(0.0)).alias(f"c{i}")
        for i, name in enumerate(columns)
    ]


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1.0, values, out=np.zeros_like(values), where=values > 0)
