"""Iterative solver for the fixed point of a random walk on a weighted graph."""

from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup_join
from shoptrail.sources.workspace import ScratchSpace, stage

STEPS_PER_CYCLE = 10
# Up to this size, nodes and their values are broadcast so the join does not shuffle the edges.
MAX_BROADCAST_BYTES = 64 << 20
LINKS_PER_SALT_BUCKET = 100_000

_RESIDUAL_COLUMNS = [f"residual_{step}" for step in range(STEPS_PER_CYCLE + 1)]
_VALUE_BYTES_PER_NODE = 8 * (len(_RESIDUAL_COLUMNS) + 3)
_STALL_RATIO = 0.98


class ConvergenceError(RuntimeError):
    """Raised when the solver does not converge within the maximum number of cycles."""


def solve_fixed_point(
    edges_df: DataFrame,
    nodes_df: DataFrame,
    tolerance: float = 1e-10,
    max_cycles: int = 500,
) -> DataFrame:
    """Solve ``value[target] = base[target] + sum(weight * value[source])`` for every node.

    ``edges_df`` has source, target and weight; ``nodes_df`` has node and base. Returns node and
    value once every residual is within the tolerance, even when scaled by the factor by which the
    walk has amplified the base values. Nodes unreachable from any non-zero base get exactly 0.

    Each cycle propagates the residual along the edges several times, then applies the linear
    combination of those steps that minimizes the residual (restarted GMRES). This needs far fewer
    passes than plain iteration. The weights come from a small Gram matrix observed during staging.
    """
    # Null-weight self-loops preserve each node's existing columns through the aggregation.
    self_loops_df = nodes_df.select(
        F.col("node").alias("source"), F.col("node").alias("target")
    )
    all_edges_df = edges_df.unionByName(self_loops_df, allowMissingColumns=True)
    state_df = nodes_df.select(
        "node", F.lit(0.0).alias("value"), F.col("base").alias(_RESIDUAL_COLUMNS[0])
    )
    base_norm = nodes_df.agg(F.sum(F.abs("base"))).first()[0]
    with ScratchSpace() as scratch:
        can_broadcast = _estimate_size_bytes(nodes_df) <= MAX_BROADCAST_BYTES
        join_edges = (_make_broadcast_join if can_broadcast else _make_salted_join)(
            all_edges_df, scratch
        )
        staged_df = state_df
        for _ in range(max_cycles):
            for step in range(STEPS_PER_CYCLE):
                state_df = _propagate_residual(
                    join_edges(state_df.withColumnRenamed("node", "source")), step
                )
            previous_staged_df, (staged_df, state_df) = (
                staged_df,
                _apply_optimal_weights(state_df, scratch),
            )
            scratch.release(previous_staged_df)
            max_residual, value_norm = state_df.agg(
                F.max(F.abs(_RESIDUAL_COLUMNS[0])), F.sum(F.abs("value"))
            ).first()
            if (
                not max_residual
                or max_residual * max(value_norm / base_norm, 1) <= tolerance
            ):
                return stage(state_df.select("node", "value"))
    raise ConvergenceError(f"errors above {tolerance} remain after {max_cycles} cycles")


def _make_broadcast_join(
    edges_df: DataFrame, scratch: ScratchSpace
) -> Callable[[DataFrame], DataFrame]:
    partitioned_df = scratch.stage(edges_df).repartition("target")
    return lambda sources_df: partitioned_df.join(F.broadcast(sources_df), "source")


def _make_salted_join(
    edges_df: DataFrame, scratch: ScratchSpace
) -> Callable[[DataFrame], DataFrame]:
    """Partition edges by source once, salting hot keys, so each join shuffles only node values."""
    salt_counts_df = edges_df.groupBy("source").agg(
        F.ceil(F.count("*") / LINKS_PER_SALT_BUCKET).alias("lanes")
    )
    hot_keys_df = scratch.stage(salt_counts_df.filter(F.col("lanes") > 1))

    def add_salt_count(df: DataFrame) -> DataFrame:
        return lookup_join(df, hot_keys_df, ["source"], "left").fillna({"lanes": 1})

    salted_df = add_salt_count(edges_df).withColumn(
        "lane", F.pmod(F.xxhash64("target"), "lanes")
    )
    partitioned_df = scratch.stage_by(salted_df.drop("lanes"), "source", "lane")
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    return lambda sources_df: partitioned_df.join(
        add_salt_count(sources_df).withColumn("lane", exploded_salts),
        ["source", "lane"],
    )


def _estimate_size_bytes(nodes_df: DataFrame) -> int:
    bytes_per_node = (
        F.octet_length(F.col("node").cast("string")) + _VALUE_BYTES_PER_NODE
    )
    return nodes_df.agg(F.zeroifnull(F.sum(bytes_per_node))).first()[0]


def _propagate_residual(messages_df: DataFrame, step: int) -> DataFrame:
    """Propagate the latest residual one hop into a new column, given edges with source state."""
    state_columns = ("value", *_RESIDUAL_COLUMNS[: step + 1])
    return (
        messages_df.groupBy("target")
        .agg(
            *(
                F.expr(f"sum({name}) FILTER (WHERE weight IS NULL) AS {name}")
                for name in state_columns
            ),
            F.expr(
                f"coalesce(sum(weight * {state_columns[-1]}), 0) AS {_RESIDUAL_COLUMNS[step + 1]}"
            ),
        )
        .withColumnRenamed("target", "node")
    )


def _apply_optimal_weights(
    state_df: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the staged input state and the new values and residual after the GMRES update."""
    dot_products = (
        f"sum({a} * {b})"
        for a, b in combinations_with_replacement(_RESIDUAL_COLUMNS, 2)
    )
    observation = Observation()
    staged_df = scratch.stage(
        state_df.observe(
            observation, F.expr(f"array({', '.join(dot_products)}) AS sums")
        )
    )

    gram = np.zeros((len(_RESIDUAL_COLUMNS), len(_RESIDUAL_COLUMNS)))
    gram[np.triu_indices_from(gram)] = [
        total or 0.0 for total in observation.get["sums"]
    ]
    update_weights, residual_weights = _solve_residual_weights(
        gram + np.triu(gram, 1).T
    )
    return staged_df, staged_df.selectExpr(
        "node",
        f"value + {_weighted_residuals_sql(update_weights)} AS value",
        f"{_weighted_residuals_sql(residual_weights)} AS {_RESIDUAL_COLUMNS[0]}",
    )


def _solve_residual_weights(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual column weights for the value update and for the remaining residual.

    Adding residual i to the values subtracts residual i from the error and adds residual i + 1.
    """
    size = len(gram)
    initial_residual = np.eye(size)[0]
    update_matrix = np.eye(size, size - 1) - np.eye(size, size - 1, k=-1)
    normal_matrix = update_matrix.T @ gram @ update_matrix
    scale = np.sqrt(np.where(np.diag(normal_matrix) > 0, np.diag(normal_matrix), 1.0))
    rhs = update_matrix.T @ gram @ initial_residual
    weights = (
        np.linalg.lstsq(
            normal_matrix / np.outer(scale, scale), rhs / scale, rcond=1e-14
        )[0]
        / scale
    )
    residual = initial_residual - update_matrix @ weights
    if residual @ gram @ residual > _STALL_RATIO * gram[0, 0]:
        # Restarted GMRES can stall, so fall back to plain iteration, which always converges.
        weights = np.ones(size - 1)
    return weights, initial_residual - update_matrix @ weights


def _weighted_residuals_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{name} * {weight!r}D"
        for name, weight in zip(_RESIDUAL_COLUMNS, weights.tolist())
    )
