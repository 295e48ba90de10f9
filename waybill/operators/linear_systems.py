"""Distributed solvers for linear systems of any size, with one DataFrame row per unknown."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import skew_join
from waybill.scratch import scratch_table

_RELATIVE_TOLERANCE = 1e-11
_NEGLIGIBLE_PROBABILITY = 1e-15
# Eliminate a state only when its fill-in (in-degree * out-degree) is at most this multiple of the median.
_MAX_FILL_IN = 16


def conjugate_gradients(
    equations: DataFrame, matvec: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Solve a symmetric positive definite system, for which conjugate gradients always converges.

    ``equations`` has one row per ``unknown``, with its right-hand side ``target`` and a positive
    preconditioner ``scale`` that approximates the matrix diagonal. ``matvec`` computes the matrix-vector
    product. Its input, its output and the returned solution all have ``unknown`` and ``value`` columns.
    Only dot products are collected to the driver.
    """
    vectors = equations.selectExpr(
        "unknown", "scale", "0D AS value", "target AS residual", "0D AS direction"
    )
    initial_error, prev_error = None, 1.0
    while True:
        error = _sum_expr(vectors, "residual * residual / scale")
        initial_error = initial_error or error
        if error <= _RELATIVE_TOLERANCE**2 * initial_error:
            return vectors.select("unknown", "value")
        vectors = vectors.withColumn(
            "direction",
            F.expr("residual / scale") + error / prev_error * F.col("direction"),
        )
        product = matvec(vectors.selectExpr("unknown", "direction AS value")).toDF(
            "unknown", "product"
        )
        vectors = scratch_table(vectors.drop("product").join(product, "unknown"))
        step_size = error / _sum_expr(vectors, "direction * product")
        prev_error = error
        vectors = vectors.withColumn(
            "value", F.col("value") + step_size * F.col("direction")
        )
        vectors = vectors.withColumn(
            "residual", F.col("residual") - step_size * F.col("product")
        )


def _sum_expr(vectors: DataFrame, expr: str) -> float:
    return vectors.selectExpr(f"sum({expr})").first()[0] or 0.0


def solve_absorbing_chain(transitions: DataFrame) -> DataFrame:
    """Solve an absorbing Markov chain for each state's success probability (``chance``) and expected ``steps``.

    Each transition goes from ``state`` to ``next_state`` with probability proportional to ``weight``.
    A null ``next_state`` means absorption, and ``ends_well`` flags successful outcomes. Each iteration
    eliminates states by replacing their incoming transitions with their outgoing ones, doubling the
    path length covered, until the unabsorbed probability is negligible. High-degree states are deferred
    until their neighbours are eliminated, to avoid the fill-in from connecting every pair of them.
    """
    edges = transitions.selectExpr(
        "state",
        "next_state",
        "double(weight) AS share",
        "if(ends_well, weight, 0D) AS chance",
    )
    step_weights = transitions.selectExpr("state", "NULL", "0D", "0D", "weight")
    paths = _eliminate_self_loops(
        edges.withColumn("steps", F.lit(0.0)).union(step_weights)
    )
    while True:
        endpoints = paths.selectExpr(
            "stack(2, state, 1, 0, next_state, 0, 1) AS (state, leaving, entering)"
        )
        fill_in = (
            endpoints.groupBy("state")
            .agg(F.expr("sum(leaving) * sum(entering) AS fill"))
            .where("fill > 0")
        )
        median_fill_in = fill_in.agg(F.percentile_approx("fill", 0.5)).first()[0]
        if median_fill_in is None:
            return paths.select("state", "chance", "steps")
        to_eliminate = skew_join(
            paths,
            fill_in.where(F.col("fill") <= _MAX_FILL_IN * median_fill_in),
            "state",
            "semi",
        )
        next_hops = to_eliminate.selectExpr(
            "state AS next_state", "struct(*) AS beyond"
        )
        extended_paths = skew_join(paths, next_hops, "next_state", "left").selectExpr(
            "state",
            "if(beyond IS NULL, next_state, beyond.next_state) AS next_state",
            *(
                f"coalesce(share * beyond.{name}, {name}) AS {name}"
                for name in ("share", "chance", "steps")
            ),
        )
        paths = _eliminate_self_loops(extended_paths)


def _eliminate_self_loops(paths: DataFrame) -> DataFrame:
    """Drop self-loops, merge parallel transitions and renormalize each state's outgoing probabilities.

    Each state's row with a null ``next_state`` accumulates its absorbed probability and expected steps.
    """
    value_columns = ("share", "chance", "steps")
    outgoing = paths.where("NOT state <=> next_state")
    merged = outgoing.groupBy("state", "next_state").agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
    normalized_exprs = (
        f"{name} / sum(share) OVER (PARTITION BY state) AS {name}"
        for name in value_columns
    )
    is_significant = f"next_state IS NULL OR share > {_NEGLIGIBLE_PROBABILITY}"
    return scratch_table(
        merged.selectExpr("state", "next_state", *normalized_exprs).where(
            is_significant
        )
    )
