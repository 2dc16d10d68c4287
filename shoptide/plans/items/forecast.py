"""Forecast each item's views for the next hour from its views in the last two hours."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.times import HOUR
from shoptide.plans.traffic.analysis import views
from shoptide.session import truncate_lineage


def build_hourly_features(behavior: DataFrame) -> DataFrame:
    """Count views per item and active ``hour`` as ``last_cnt``, with adjacent hours as ``prev_cnt`` and ``next_cnt``."""
    views_by_hour = views(behavior, "item_id").groupBy(
        "item_id", F.floor(F.col("ts") / HOUR).alias("hour")
    )

    def count_at_offset(offset: int) -> Column:
        offset_window = (
            Window.partitionBy("item_id").orderBy("hour").rangeBetween(offset, offset)
        )
        return F.coalesce(F.sum("last_cnt").over(offset_window), F.lit(0))

    return views_by_hour.agg(F.count("*").alias("last_cnt")).withColumns(
        {"prev_cnt": count_at_offset(-1), "next_cnt": count_at_offset(1)}
    )


def fit_autoregression(features: DataFrame) -> list[float]:
    """Return the minimum-norm least-squares ``[a, b, c]`` for ``next_cnt = a + b * last_cnt + c * prev_cnt``.

    Spark aggregates the rows into the twelve sums of the normal equations. The sums are exact, so
    singularity detection is not affected by rounding.
    """
    terms = [
        F.expr(f"CAST({term} AS decimal(18, 0))")
        for term in ("1", "last_cnt", "prev_cnt", "next_cnt")
    ]
    sums = features.agg(
        *[F.array(*[F.sum(row * column) for column in terms]) for row in terms[:3]]
    ).first()
    equations = [[Fraction(value or 0) for value in row] for row in sums]
    return [
        float(value)
        for value in _solve_min_norm(
            [row[:3] for row in equations], [row[3] for row in equations]
        )
    ]


def forecast_views(behavior: DataFrame) -> DataFrame:
    """Forecast next-hour views for the items viewed in the latest hour, training on all earlier hours."""
    features = truncate_lineage(build_hourly_features(behavior))
    latest_hour = F.lit(features.agg(F.max("hour")).first()[0])
    a, b, c = fit_autoregression(features.filter(F.col("hour") < latest_hour))
    forecast = (a + b * F.col("last_cnt") + c * F.col("prev_cnt")).alias("forecast")
    return features.filter(F.col("hour") == latest_hour).select(
        "item_id", "last_cnt", "prev_cnt", forecast
    )


def _solve_min_norm(
    matrix: list[list[Fraction]], targets: list[Fraction]
) -> list[Fraction]:
    """Solve a consistent linear system within its row space, which gives the minimum-norm solution."""

    def dot(left: list[Fraction], right: list[Fraction]) -> Fraction:
        return sum(x * y for x, y in zip(left, right))

    def add_component(
        vector: list[Fraction], direction: list[Fraction], dot_delta: Fraction
    ) -> list[Fraction]:
        return [
            x + dot_delta / dot(direction, direction) * y
            for x, y in zip(vector, direction)
        ]

    solution, basis = [Fraction(0)] * len(matrix), []
    for row, target in zip(matrix, targets):
        orthogonal_row = row
        for basis_vector in basis:
            orthogonal_row = add_component(
                orthogonal_row, basis_vector, -dot(row, basis_vector)
            )
        if any(orthogonal_row):
            solution = add_component(
                solution, orthogonal_row, target - dot(row, solution)
            )
            basis.append(orthogonal_row)
    return solution
