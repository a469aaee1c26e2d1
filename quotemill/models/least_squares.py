"""Weighted least squares for models with only categorical effects.

    value = group fixed effect + sum of factor-level effects + error

There may be billions of groups, so their fixed effects are absorbed rather than estimated. This leaves
the system (A - U'U + penalty I) x = b over the factor levels, called terms: A holds the weighted co-occurrence
of terms in cells, and U has one row of loadings per group. Regardless of size, the system stays in DataFrames
and is solved with the conjugate gradient method.
"""

import logging
from collections.abc import Sequence
from itertools import count, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    lit,
    split,
    sqrt,
    struct,
)

from quotemill.operators.joins import (
    apply_join_hint,
    prepare_lookup,
    estimate_broadcast_bytes,
)
from quotemill.operators.selection import filter_not_null
from quotemill.workspace import pin

log = logging.getLogger(__name__)

# Convergence threshold for the largest absolute preconditioned residual, in units of `value`.
TOLERANCE = 1e-10


class ConvergenceError(ArithmeticError):
    """Raised when a fit does not reach the tolerance. No partial result is returned."""


class FitResult(NamedTuple):
    """The result rows and iteration count of a converged fit."""

    rows: DataFrame
    iterations: int


class _LinearSystem(NamedTuple):
    """The normal equations as DataFrames: b with each term's weight, the entries of A, and the entries of U."""

    terms: DataFrame
    overlaps: DataFrame
    loadings: DataFrame
    penalty: float


def fit_effects(
    cells: DataFrame,
    group_keys: Sequence[str],
    factors: Sequence[str],
    penalty: float = 0.0,
    max_iterations: int | None = None,
) -> FitResult:
    """Fit the model to cells with a `weight` and a `value`, returning (factor, level, weight, effect) rows.

    A null level has no effect. `penalty` is the ridge (L2) penalty on the factor effects.
    If the system is underdetermined, the solution with the minimum weighted norm is chosen, so the effects of
    levels connected through shared groups average to zero.

    In exact arithmetic the solver needs at most one iteration per term. It raises `ConvergenceError` after many
    times that number, or after `max_iterations` if given.
    """
    system = _build_normal_equations(pin(cells), group_keys, factors, penalty)
    fit = _solve_conjugate_gradient(
        system, max_iterations or 100 + 10 * system.terms.count()
    )
    log.info(
        "The effects of %s converged after %d iterations",
        ", ".join(factors),
        fit.iterations,
    )
    parts = split("term", "=", 2)
    return fit._replace(
        rows=fit.rows.select(
            parts[0].alias("factor"), parts[1].alias("level"), "weight", "effect"
        )
    )


def _build_normal_equations(
    cells: DataFrame, group_keys: Sequence[str], factors: Sequence[str], penalty: float
) -> _LinearSystem:
    weight, value = col("weight"), col("value")
    cell_terms = [concat(lit(f"{factor}="), factor) for factor in factors]
    group_stats = cells.groupBy(*group_keys).agg(
        F.sum(weight).alias("group_weight"),
        (F.sum(weight * value) / F.sum(weight)).alias("group_mean"),
    )
    entries = cells.join(prepare_lookup(group_stats), list(group_keys)).withColumn(
        "term", explode(array(*cell_terms))
    )
    loadings = pin(
        filter_not_null(entries, "term")
        .groupBy(struct(*group_keys).alias("group"), "term")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight / sqrt("group_weight")).alias("loading"),
            F.sum(weight * (value - col("group_mean"))).alias("target"),
        )
    )
    terms = pin(
        loadings.groupBy("term").agg(
            F.sum(weight).alias("weight"), F.sum("target").alias("target")
        )
    )
    term_pairs = [
        struct(left.alias("term"), right.alias("other"))
        for left, right in product(cell_terms, repeat=2)
    ]
    cooccurrences = filter_not_null(
        cells.select(weight, inline(array(*term_pairs))), "term", "other"
    )
    overlaps = pin(
        cooccurrences.groupBy("term", "other").agg(F.sum(weight).alias("overlap"))
    )
    return _LinearSystem(
        terms, overlaps, loadings.select("group", "term", "loading"), penalty
    )


def _solve_conjugate_gradient(system: _LinearSystem, max_iterations: int) -> FitResult:
    """Solve the system. Starting from zero and preconditioning by the weights keeps underdetermined effects centred."""
    effect, residual, direction, matvec = map(
        col, ("effect", "residual", "direction", "image")
    )
    diagonal = col("weight") + system.penalty
    # The two joined vectors have the same keys in every iteration, so estimate their sizes only once.
    term_bytes = estimate_broadcast_bytes(system.terms)
    group_bytes = estimate_broadcast_bytes(system.loadings.groupBy("group").count())

    state = system.terms.withColumnRenamed("target", "residual")
    state = state.withColumns({"effect": lit(0.0), "direction": residual / diagonal})
    inner_products = [
        F.sum(expr / diagonal)
        for expr in (residual * residual, residual * matvec, matvec * matvec)
    ]
    for iterations in count():
        state = pin(_with_matrix_vector_product(system, state, term_bytes, group_bytes))
        stats = state.agg(
            *inner_products,
            F.sum(direction * matvec),
            F.max(F.abs(residual) / diagonal),
        ).first()
        residual_sq, cross_term, matvec_sq, curvature, max_residual = stats
        if (max_residual or 0) <= TOLERANCE:
            return FitResult(state, iterations)
        if iterations == max_iterations or not curvature > 0:
            raise ConvergenceError(
                f"The effects did not converge in {iterations} iterations"
            )
        step = residual_sq / curvature
        next_residual_sq = max(
            residual_sq - 2 * step * cross_term + step**2 * matvec_sq, 0
        )
        state = state.withColumns(
            {"effect": effect + step * direction, "residual": residual - step * matvec}
        )
        state = state.withColumn(
            "direction",
            residual / diagonal + next_residual_sq / residual_sq * direction,
        ).drop("image")


def _with_matrix_vector_product(
    system: _LinearSystem, state: DataFrame, term_bytes: int, group_bytes: int
) -> DataFrame:
    """Add an `image` column with the product of the system matrix and the `direction` vector."""
    direction = col("direction")
    loading = col("loading")
    vector = apply_join_hint(state.select("term", "direction"), term_bytes)
    by_group = system.loadings.join(vector, "term").groupBy("group")
    projections = apply_join_hint(
        by_group.agg(F.sum(loading * direction).alias("projection")), group_bytes
    )
    group_part = system.loadings.join(projections, "group").select(
        "term", (-loading * col("projection")).alias("part")
    )
    joined_overlaps = system.overlaps.join(vector.toDF("other", "direction"), "other")
    overlap_part = joined_overlaps.select("term", col("overlap") * direction)
    penalty_part = state.withColumn("part", system.penalty * direction)
    passthrough_columns = [
        F.max(column).alias(column) for column in state.columns if column != "term"
    ]
    parts = penalty_part.unionByName(
        group_part.union(overlap_part), allowMissingColumns=True
    )
    return parts.groupBy("term").agg(*passthrough_columns, F.sum("part").alias("image"))
