"""Huber regression, fitted for all units at once.

The loss is convex and piecewise quadratic, so a Newton step reaches the minimum once the outliers
are correctly identified. Far from the minimum it can overshoot, while iteratively reweighted least
squares (IRLS) is stable but slow. Each pass therefore tries several blends of the two and keeps the best.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    element_at,
    explode_outer,
    greatest,
    least,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from plantseries.errors import NotConverged
from plantseries.operators.lines import Moments
from plantseries.operators.lookup import Dimension, lookup
from plantseries.workspace import checkpoint

# Weight of outliers in the Hessian: 1 gives IRLS, near 0 gives Newton's method.
_BLEND_FACTORS = (1.0, 0.1, 0.01, 1e-3, 1e-5, 1e-9)
# A unit has converged when a step would reduce its mean loss by less than this fraction.
_TOLERANCE = 1e-13


def fit_huber_lines(
    df: DataFrame, x: str, y: str, threshold: float, max_passes: int = 1_000
) -> DataFrame:
    """Fit a line for each unit whose ``x`` varies, returning ``n_rows``, ``slope``, ``intercept`` and mean ``loss``.

    The loss is quadratic for residuals up to ``threshold`` and linear beyond it. ``df`` is scanned once
    per pass and must not contain nulls.

    Raises:
        NotConverged: If any fit is still improving after ``max_passes``.
    """
    moments = Moments.of(col(x), col(y))
    candidates = Dimension(
        df.groupBy("unit_id")
        .agg(
            moments.n_rows.alias("n_rows"),
            moments.mean_x.alias("centre"),
            moments.mean_y.alias("level"),
            moments.slope.alias("slope"),
            lit(None).cast("double").alias("loss"),
        )
        .where(col("slope").isNotNull())
    )
    converged_fits = []
    baseline_bytes = candidates.size_bytes * len(_BLEND_FACTORS)
    for n_passes in count():
        if n_passes == max_passes:
            raise NotConverged(
                f"The line of unit {candidates.rows.first().unit_id} still improves after {n_passes} passes"
            )
        best_lines = _select_best_line(
            lookup(df, candidates, ["unit_id"], spread=y), x, y, threshold
        )
        updated_lines = checkpoint(_generate_candidate_lines(best_lines))
        converged_fits.append(updated_lines.where("done"))
        candidates = Dimension(updated_lines.where("NOT done"))
        if candidates.is_empty:
            break
        if candidates.size_bytes < baseline_bytes / 4:
            # Filter out converged units so a few slow ones don't force a full scan on every pass.
            df = checkpoint(lookup(df, candidates, ["unit_id"], "left_semi", spread=y))
            baseline_bytes = candidates.size_bytes
    intercept = col("level") - col("slope") * col("centre")
    return reduce(DataFrame.union, converged_fits).select(
        "unit_id", "n_rows", "slope", intercept.alias("intercept"), "loss"
    )


def _select_best_line(df: DataFrame, x: str, y: str, threshold: float) -> DataFrame:
    """Select the lowest-loss candidate line per unit, with its gradient and Hessian terms."""
    dx = col(x) - col("centre")
    residual = col(y) - col("level") - col("slope") * dx
    abs_residual = F.abs(residual)
    clipped_residual = greatest(least(residual, lit(threshold)), lit(-threshold))
    inlier_weight = (abs_residual <= threshold).cast("double")
    outlier_weight = when(abs_residual > threshold, threshold / abs_residual).otherwise(
        0.0
    )
    terms = {
        "new_loss": clipped_residual * (residual - clipped_residual / 2),
        "pull": clipped_residual,
        "pull_x": clipped_residual * dx,
        "inside": inlier_weight,
        "inside_x": inlier_weight * dx,
        "inside_xx": inlier_weight * dx * dx,
        "outside": outlier_weight,
        "outside_x": outlier_weight * dx,
        "outside_xx": outlier_weight * dx * dx,
    }
    line_columns = ["n_rows", "centre", "level", "slope", "loss"]
    return (
        df.groupBy("unit_id", *line_columns)
        .agg(*(avg(term).alias(name) for name, term in terms.items()))
        .groupBy("unit_id")
        .agg(F.min(struct(*terms, *line_columns)).alias("best"))
        .select("unit_id", "best.*")
    )


def _generate_candidate_lines(best_lines: DataFrame) -> DataFrame:
    """Generate candidate lines for the next pass, or keep the final line for a converged unit."""
    neg_grad_level = col("pull")
    neg_grad_slope = col("pull_x")
    loss = col("new_loss")

    def compute_step(blend: Column) -> Column:
        h00, h01, h11 = (
            col(f"inside{suffix}") + blend * col(f"outside{suffix}")
            for suffix in ("", "_x", "_xx")
        )
        determinant = h00 * h11 - h01 * h01
        return struct(
            try_divide(h11 * neg_grad_level - h01 * neg_grad_slope, determinant).alias(
                "level"
            ),
            try_divide(h00 * neg_grad_slope - h01 * neg_grad_level, determinant).alias(
                "slope"
            ),
        )

    newton_step = element_at("steps", -1)
    expected_gain = F.abs(
        newton_step.level * neg_grad_level + newton_step.slope * neg_grad_slope
    )
    has_converged = least(expected_gain, col("loss") - loss) <= _TOLERANCE * greatest(
        loss, lit(1.0)
    )
    updated_params = {
        name: col(name) + coalesce(f"step.{name}", lit(0.0))
        for name in ("level", "slope")
    }
    return (
        best_lines.withColumn(
            "steps", transform(lit(list(_BLEND_FACTORS)), compute_step)
        )
        .withColumn("done", has_converged.eqNullSafe(True))
        .withColumn("step", explode_outer(when(~col("done"), col("steps"))))
        .withColumns({**updated_params, "loss": loss})
        .select("unit_id", "n_rows", "centre", "level", "slope", "loss", "done")
    )
