"""Iterative proportional fitting (raking; Deming and Stephan, 1940) of sampling rates, capped at 1.

A cell is a combination of one value from each dimension. Each iteration scales the cell rates, one dimension at a
time, so that every value's expected token count matches its target. Convergence takes dozens of iterations, so the
cell table is raked in memory when it fits. Larger tables run the same iterations as Spark jobs.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, struct, when

from cardwarden.operators.joins import join_dimension
from cardwarden.storage.scratch import materialize, tidy

MAX_ITERATIONS = 500

# Conflicting targets make some rates grow or shrink indefinitely, so rates are bounded to within this factor of 1.
MAX_RATE = 1e100


@dataclass(frozen=True)
class FixedShares:
    """Relative target weights keyed by value. The key None matches null, and unlisted values get no tokens."""

    weights: Mapping[object, float]

    def of(self, values: list, tokens: np.ndarray) -> np.ndarray:
        """Return the target weight for each of ``values``."""
        return np.array([self.weights.get(value, 0) for value in values], float)

    def column(self, value: Column, tokens: Column) -> Column:
        """Return the target weight as a column expression."""
        cases = (
            when(value.eqNullSafe(lit(key)), float(weight))
            for key, weight in self.weights.items()
        )
        return coalesce(*cases, lit(0.0))


@dataclass(frozen=True)
class TemperedShares:
    """Target weights of token count raised to ``exponent``: 1 keeps the corpus distribution and 0 makes it uniform."""

    exponent: float

    def of(self, values: list, tokens: np.ndarray) -> np.ndarray:
        """Return the target weight for each of ``values``, given their token counts."""
        return tokens**self.exponent

    def column(self, value: Column, tokens: Column) -> Column:
        """Return the target weight as a column expression."""
        return tokens**self.exponent


Targets = Mapping[str, FixedShares | TemperedShares]


def compute_rates_in_memory(
    cells: pa.Table, targets: Targets, token_share: float, tolerance: float
) -> pa.Table:
    """Compute a sampling ``rate`` from the ``tokens`` of each ``cell``, a struct with one field per target."""
    tokens, margins = cells["tokens"].to_numpy(), []
    for values, target in zip(
        cells["cell"].combine_chunks().flatten(), targets.values()
    ):
        encoded = values.dictionary_encode(null_encoding="encode")
        group_ids = encoded.indices.to_numpy()
        available = np.bincount(group_ids, tokens)
        weights = target.of(encoded.dictionary.to_pylist(), available)
        margins.append(
            (group_ids, allocate_budget(token_share * tokens.sum(), weights, available))
        )
    return pa.table({"cell": cells["cell"], "rate": rake(tokens, margins, tolerance)})


def allocate_budget(
    budget: float, weights: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, capping each allocation at its ``available`` amount."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        active_weights = weights * ~is_capped
        allocation = (
            active_weights
            * (budget - available[is_capped].sum())
            / (active_weights.sum() or 1)
        )
        if not (allocation > available).any():
            return np.where(is_capped, available, allocation)
        is_capped |= allocation > available


def rake(
    tokens: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]], tolerance: float
) -> np.ndarray:
    """Fit a sampling rate for each cell. Each margin is a pair of (group id per cell, target tokens per group)."""
    rates = np.ones(len(tokens))
    for _ in range(MAX_ITERATIONS):
        prev_rates = np.minimum(rates, 1)
        for group_ids, target_tokens in reversed(margins):
            expected = np.bincount(group_ids, tokens * np.minimum(rates, 1))
            factors = np.divide(
                target_tokens,
                expected,
                out=np.zeros(len(target_tokens)),
                where=expected > 1 / MAX_RATE,
            )
            rates = np.minimum(rates * factors[group_ids], MAX_RATE)
        if np.allclose(np.minimum(rates, 1), prev_rates, rtol=tolerance, atol=0):
            break
    return np.minimum(rates, 1)


def compute_rates_distributed(
    cells: DataFrame, targets: Targets, token_share: float, tolerance: float
) -> DataFrame:
    """Compute rates like ``compute_rates_in_memory`` for any number of cells, collecting only totals to the driver."""
    cells, capped_rate = materialize(cells.withColumn("rate", lit(1.0))), least(
        "rate", lit(1.0)
    )
    budget = token_share * cells.agg(F.sum("tokens")).first()[0]
    margins = {
        dim: _allocate_budget_distributed(cells, dim, target, budget)
        for dim, target in targets.items()
    }
    factor = expr(f"if(expected > {1 / MAX_RATE}, wanted / expected, 0) AS factor")
    for _ in range(MAX_ITERATIONS):
        cells = cells.withColumn("before", capped_rate)
        for dim, margin in reversed(margins.items()):
            with tidy(cells.sparkSession) as keep:
                keyed = cells.withColumn("group", _group_key(dim))
                expected = keyed.groupBy("group").agg(
                    F.sum(col("tokens") * capped_rate).alias("expected")
                )
                scaled = join_dimension(
                    keyed,
                    expected.join(margin, "group").select("group", factor),
                    ["group"],
                )
                cells = keep(
                    scaled.selectExpr(
                        "cell",
                        "tokens",
                        "before",
                        f"least(rate * factor, {MAX_RATE}) AS rate",
                    )
                )
        if cells.where(
            F.abs(capped_rate - col("before")) > tolerance * col("before")
        ).isEmpty():
            break
    return cells.select("cell", capped_rate.alias("rate"))


def _allocate_budget_distributed(
    cells: DataFrame, dim: str, target: FixedShares | TemperedShares, budget: float
) -> DataFrame:
    """Allocate tokens like ``allocate_budget``, returning the target (``wanted``) for each ``group`` of a dimension."""
    available = col("available")
    weight = col("weight")
    groups = cells.groupBy(_group_key(dim).alias("group")).agg(
        F.sum("tokens").alias("available")
    )
    groups = materialize(
        groups.withColumn("weight", target.column(col("group.value"), available))
    )
    scale, prev_scale = 0.0, -1.0
    while scale > prev_scale:
        prev_scale = scale
        is_capped = weight * scale > available
        allocated, active_weight = groups.agg(
            F.sum(when(is_capped, available)), F.sum(when(~is_capped, weight))
        ).first()
        scale = (
            (budget - (allocated or 0)) / active_weight if active_weight else prev_scale
        )
    return groups.select("group", least(available, weight * prev_scale).alias("wanted"))


def _group_key(dim: str) -> Column:
    """Wrap a cell's value for one dimension in a struct to make a null-safe join key."""
    return struct(col("cell")[dim].alias("value"))
