"""Solve sparse linear systems with one unknown per team or player, storing every vector as a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from scorebook.distributed.joins import join_skewed
from scorebook.functions.arithmetic import sum_columns
from scorebook.sources.scratch import materialize_with_metrics

MAX_STEPS = 1000

# A linear map from a (node, value) vector to (node, value) terms.
Coupling = Callable[[DataFrame], DataFrame]


class NotConvergedError(RuntimeError):
    """Raised when an iterative fit reaches its iteration limit without converging."""


def times(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply a (source, target, weight) matrix by a (node, value) vector, returning unsummed (node, value) terms."""
    terms = join_skewed(matrix, vector.selectExpr("node AS source", "value"), "source")
    return terms.selectExpr("target AS node", "weight * value AS value")


def sum_by_node(terms: DataFrame) -> DataFrame:
    return terms.groupBy("node").agg(F.sum("value").alias("value"))


def _with_matrix_product(state: DataFrame, coupling: Coupling) -> DataFrame:
    """Add ``product``, the matrix times residual / diagonal. State columns pass through the same shuffle."""
    coupling_terms = coupling(
        state.selectExpr("node", "residual / diagonal AS value")
    ).toDF("node", "product")
    terms = state.selectExpr("*", "residual AS product").unionByName(
        coupling_terms, allowMissingColumns=True
    )
    return terms.groupBy("node").agg(
        *sum_columns(name for name in terms.columns if name != "node")
    )


def solve(equations: DataFrame, coupling: Coupling, tolerance: float) -> DataFrame:
    """Solve ``diagonal * x + coupling(x) = constant``, a symmetric and diagonally dominant system.

    ``equations`` has one row per unknown: node, diagonal, constant, margin (the row's diagonal dominance margin)
    and any other numeric columns. Returns ``equations`` with a ``solution`` column accurate to ``tolerance``
    in every row, since the error is bounded by max(abs(residual) / margin).

    Uses the Chronopoulos and Gear (1989) variant of preconditioned conjugate gradients. It computes both inner
    products together, so each iteration applies the coupling once and materializes once.
    """
    state = equations.selectExpr(
        "*", "0D AS solution", "constant AS residual", "0D AS direction", "0D AS image"
    )
    residual_norm_sq, step_size = float("inf"), 1.0
    for _ in range(MAX_STEPS):
        state, metrics = materialize_with_metrics(
            _with_matrix_product(state, coupling),
            size=expr("sum(residual * residual / diagonal)"),
            curvature=expr("sum(product * residual / diagonal)"),
            error=expr("max(abs(residual) / margin)"),
        )
        if (metrics["error"] or 0.0) <= tolerance:
            return state.select(*equations.columns, "solution")
        beta = metrics["size"] / residual_norm_sq
        residual_norm_sq = metrics["size"]
        step_size = residual_norm_sq / (
            metrics["curvature"] - beta * residual_norm_sq / step_size
        )
        direction_sql = f"residual / diagonal + {beta}D * direction"
        image_sql = f"product + {beta}D * image"
        state = state.selectExpr(
            *equations.columns,
            f"solution + {step_size}D * ({direction_sql}) AS solution",
            f"residual - {step_size}D * ({image_sql}) AS residual",
            f"{direction_sql} AS direction",
            f"{image_sql} AS image",
        )
    raise NotConvergedError(
        f"the error may still be {metrics['error']} after {MAX_STEPS} steps"
    )
