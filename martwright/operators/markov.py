"""Absorption probabilities of a Markov chain built from observed transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.krylov import solve_linear_system
from martwright.operators.skew import HotKeys
from martwright.storage.scratch import materialize


def absorption_probabilities(
    transitions: DataFrame, goal_state: str, tolerance: float = 1e-12
) -> DataFrame:
    """Return each ``state``'s ``probability`` of reaching ``goal_state``.

    ``transitions`` is a materialized DataFrame with one row per ``state`` and ``target``, and the
    transition count as ``weight``. A target is a state, the goal state, or null for a drop-off, and
    every walk must be able to terminate. Each probability equals the weighted mean of its targets'
    probabilities, up to a relative residual of ``tolerance``.

    The system is solved by a Krylov method in which each iteration is a join and an aggregation.
    Unlike fixed-point iteration, it needs only one or two extra iterations for a cycle, however low
    the exit probability. All its vectors are zero for states that cannot reach the goal, so those
    states get exactly 0.
    """
    non_self_transitions = transitions.filter(
        ~F.col("state").eqNullSafe(F.col("target"))
    )
    goal_weight = F.sum(
        F.when(F.col("target") == goal_state, F.col("weight")).otherwise(0)
    )
    equations = non_self_transitions.groupBy("state").agg(
        F.sum("weight").alias("moves"), (goal_weight / F.sum("weight")).alias("b")
    )
    transient_transitions = non_self_transitions.filter(F.col("target") != goal_state)
    hot_keys = HotKeys.of(transient_transitions, "target")

    def subtract_target_mean(df: DataFrame) -> DataFrame:
        values = df.selectExpr("state AS known", "vector AS value")
        joined = hot_keys.left_join(
            transient_transitions,
            values,
            ("target", "known"),
            spread_by=F.hash("state"),
        )
        weighted_sums = joined.groupBy("state").agg(
            F.expr("sum(weight * value) AS onward")
        )
        product = F.expr("vector - coalesce(onward / moves, 0)")
        return (
            df.join(weighted_sums, "state", "left")
            .withColumn("product", product)
            .drop("onward")
        )

    solution = solve_linear_system(
        materialize(equations), subtract_target_mean, tolerance
    )
    return solution.selectExpr("state", "least(greatest(x, 0D), 1D) AS probability")
