"""Restarted GMRES (Saad and Schultz) for sparse linear systems with vectors held in DataFrames.

Each iteration computes one matrix-vector product in Spark and stores the result alongside the
previous basis vectors. Only their inner products are collected, one row per iteration so far.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.storage.scratch import Materializer, materialize, workspace

# Initial number of iterations between restarts. Doubled whenever a cycle fails to halve the residual.
RESTART_ITERATIONS = 40

# A product this close to the span of the current basis contributes only rounding error.
_BREAKDOWN_TOLERANCE = 1e-6

MatVec = Callable[[DataFrame], DataFrame]


def solve_linear_system(
    equations: DataFrame, matvec: MatVec, tolerance: float
) -> DataFrame:
    """Solve ``Ax = b`` for the right-hand side in column ``b``, adding the solution as column ``x``.

    Args:
        equations: a materialized DataFrame with one row per unknown. The matrix must be nonsingular.
        matvec: adds a ``product`` column holding the matrix multiplied by the ``vector`` column.
        tolerance: the maximum residual norm, relative to the norm of ``x``.
    """
    rows = equations.withColumns({"x": F.lit(0.0), "residual": F.col("b")})
    max_iterations = RESTART_ITERATIONS
    previous_residual_norm = np.inf
    while True:
        squared_norms = (
            rows.selectExpr("sum(residual * residual)", "sum(x * x)").fillna(0).first()
        )
        residual_norm, solution_norm = np.sqrt(squared_norms)
        if residual_norm <= tolerance * solution_norm:
            return rows.drop("residual")
        if residual_norm > previous_residual_norm / 2:
            if max_iterations > 2 * equations.count() + RESTART_ITERATIONS:
                raise ArithmeticError(
                    f"the residual stays at {residual_norm}; is the matrix singular?"
                )
            max_iterations *= 2
        previous_residual_norm = residual_norm
        with workspace(rows.sparkSession) as materializer:
            updated = _run_gmres_cycle(
                rows,
                matvec,
                materializer,
                max_iterations,
                residual_norm,
                tolerance * max(solution_norm, residual_norm) / 2,
            )
            with_product = matvec(updated.withColumn("vector", F.col("x")))
            residual = (F.col("b") - F.col("product")).alias("residual")
            rows = materialize(with_product.select(*equations.columns, "x", residual))


def _run_gmres_cycle(
    rows: DataFrame,
    matvec: MatVec,
    keep: Materializer,
    max_iterations: int,
    residual_norm: float,
    target_norm: float,
) -> DataFrame:
    """Update ``x`` with the correction from the Krylov subspace that minimizes the residual.

    The basis is only approximately orthogonal, so projections use its computed Gram matrix.
    """
    rows = rows.withColumn("basis", F.array().cast("array<double>"))
    vector = F.col("residual") / float(residual_norm)
    gram = np.eye(max_iterations + 1)
    hessenberg = np.zeros((max_iterations + 1, max_iterations))
    for n in range(1, max_iterations + 1):
        with_vector = rows.withColumn("vector", vector).drop("product")
        rows = keep(
            matvec(
                with_vector.withColumn("basis", F.expr("array_append(basis, vector)"))
            )
        )
        vector_dots, product_dots = _inner_products(rows)
        gram[n - 1, :n] = gram[:n, n - 1] = vector_dots[:n]
        projection_coeffs = np.linalg.solve(gram[:n, :n], product_dots[:n])
        orthogonal_norm = np.sqrt(
            max(product_dots[n] - projection_coeffs @ product_dots[:n], 0)
        )
        hessenberg[: n + 1, n - 1] = (*projection_coeffs, orthogonal_norm)

        cholesky_factor = np.linalg.cholesky(gram[: n + 1, : n + 1]).T
        lhs = cholesky_factor @ hessenberg[: n + 1, :n]
        rhs = cholesky_factor[:, 0] * residual_norm
        weights = np.linalg.lstsq(lhs, rhs, rcond=None)[0]
        converged = np.linalg.norm(lhs @ weights - rhs) <= target_norm
        if converged or orthogonal_norm <= _BREAKDOWN_TOLERANCE * np.sqrt(
            product_dots[n]
        ):
            break
        vector = (F.col("product") - _linear_combination(projection_coeffs)) / float(
            orthogonal_norm
        )
    return rows.withColumn("x", F.col("x") + _linear_combination(weights)).drop(
        "basis", "product"
    )


def _inner_products(rows: DataFrame) -> np.ndarray:
    """Return the inner products of ``vector`` and ``product`` with each basis vector and ``product``."""
    entries = rows.selectExpr(
        "vector", "product", "posexplode(array_append(basis, product))"
    )
    sums = entries.groupBy("pos").agg(
        F.expr("sum(col * vector)"), F.expr("sum(col * product)")
    )
    return np.array(sorted(sums.collect()))[:, 1:].T


def _linear_combination(weights: np.ndarray) -> Column:
    weights_sql = ", ".join(f"{weight:.17e}" for weight in weights)
    terms_sql = (
        f"zip_with(basis, array({weights_sql}), (entry, weight) -> entry * weight)"
    )
    return F.expr(f"aggregate({terms_sql}, 0D, (total, term) -> total + term)")
