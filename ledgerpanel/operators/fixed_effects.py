"""Least-squares fit of ``value = entity effect + date effect`` on an unbalanced panel.

Given the date effects, an entity's effect is the mean of its residuals. Substituting that leaves a linear system with
one unknown per date. Each task accumulates partial sums over its entities, so the system collected and solved on the
driver scales with the number of dates rather than the size of the panel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpanel.functions.numbers import is_finite, weighted_mean
from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.operators.series import drop_null_keys
from ledgerpanel.schemas import DOUBLE, build_schema
from ledgerpanel.settings import MATRIX_PERIODS
from ledgerpanel.workspace import stage

_TOLERANCE = 1e-11


class _Cells(NamedTuple):
    """A batch of entity histories, flattened to one entry per entity and date."""

    entity: np.ndarray
    period: np.ndarray
    rows: np.ndarray
    rows_of_entity: np.ndarray

    def entity_means(self, period_values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.entity, self.rows * period_values[self.period])
            / self.rows_of_entity
        )


def two_way_effects(df: DataFrame, entity: str, date: str, value: str) -> DataFrame:
    """Return the mean ``value``, ``entity_effect``, ``date_effect`` and ``fitted`` for each entity and date.

    Input rows are weighted equally. Date effects average zero over the rows, so entity effects absorb the intercept.
    """
    histories = stage(
        drop_null_keys(df, [entity, date])
        .where(is_finite(value))
        .groupBy(entity, F.unix_date(date).alias("day"))
        .agg(F.count("*").alias("rows"), F.avg(value).alias("mean"))
        .groupBy(entity)
        .agg(
            F.collect_list(F.struct("day", "rows", "mean")).alias("cells"),
            weighted_mean("mean", "rows").alias("level"),
        )
    )
    days, effects = _fit_date_effects(histories)

    def add_entity_effects(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entity_effects = batch["level"].to_numpy() - _flatten(
                batch, days
            ).entity_means(effects)
            yield batch.append_column("entity_effect", pa.array(entity_effects))

    fitted = histories.mapInArrow(
        add_entity_effects, build_schema(*histories.schema, entity_effect=DOUBLE)
    )
    date_effects = df.sparkSession.createDataFrame(
        pa.table({"day": days, "date_effect": effects})
    )
    return join_lookup(
        fitted.select(entity, "entity_effect", F.inline("cells")), date_effects, ["day"]
    ).select(
        entity,
        F.date_from_unix_date("day").alias(date),
        F.col("mean").alias(value),
        "entity_effect",
        "date_effect",
        (F.col("entity_effect") + F.col("date_effect")).alias("fitted"),
    )


def _fit_date_effects(histories: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct days and their fitted effects."""
    deviation = F.col("rows") * (F.col("mean") - F.col("level"))
    daily_totals = (
        histories.select("level", F.inline("cells"))
        .groupBy("day")
        .agg(F.sum("rows"), F.sum(deviation))
    )
    days, rows, deviations = (
        column.to_numpy() for column in daily_totals.toArrow().sort_by("day").columns
    )
    if len(days) == 0:
        return days, deviations
    solve = (
        _solve_directly
        if len(days) <= MATRIX_PERIODS.of(histories.sparkSession)
        else _solve_iteratively
    )
    effects = solve(histories, days, rows, deviations)
    return days, effects - np.average(effects, weights=rows)


def _solve_directly(
    histories: DataFrame, days: np.ndarray, rows: np.ndarray, deviations: np.ndarray
) -> np.ndarray:
    """Build the date-by-date matrix in one pass and solve by pseudoinverse.

    The null space, one constant per connected component of the panel, is ignored.
    """
    n_days = len(days)

    def compute_gram_matrix(cells: _Cells) -> np.ndarray:
        incidence = np.zeros((len(cells.rows_of_entity), n_days))
        incidence[cells.entity, cells.period] = (
            cells.rows / np.sqrt(cells.rows_of_entity)[cells.entity]
        )
        return (incidence.T @ incidence).ravel()

    scale = 1 / np.sqrt(rows)
    gram = _sum_over_entities(
        histories, days, compute_gram_matrix, n_days * n_days
    ).reshape(n_days, n_days)
    eigvals, eigvecs = np.linalg.eigh(np.eye(n_days) - gram * np.outer(scale, scale))
    nonzero = eigvals > _TOLERANCE
    return scale * (
        eigvecs[:, nonzero]
        @ (eigvecs[:, nonzero].T @ (scale * deviations) / eigvals[nonzero])
    )


def _solve_iteratively(
    histories: DataFrame, days: np.ndarray, rows: np.ndarray, deviations: np.ndarray
) -> np.ndarray:
    """Solve by matrix-free preconditioned conjugate gradients, with one pass over the data per iteration."""
    n_days = len(days)

    def matvec(vector: np.ndarray) -> np.ndarray:
        def sum_entity_means(cells: _Cells) -> np.ndarray:
            return np.bincount(
                cells.period,
                cells.rows * cells.entity_means(vector)[cells.entity],
                n_days,
            )

        return rows * vector - _sum_over_entities(
            histories, days, sum_entity_means, n_days
        )

    mean_square = (
        histories.select(F.inline("cells"))
        .agg(weighted_mean(F.col("mean") ** 2, "rows"))
        .first()[0]
    )
    effects = np.zeros(n_days)
    residual = deviations
    direction = residual / rows
    error = residual @ direction
    for _ in range(10 * n_days):
        if error <= _TOLERANCE**2 * mean_square * rows.sum():
            return effects
        product = matvec(direction)
        step_size = error / (direction @ product)
        effects = effects + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / rows)
        direction = residual / rows + error / previous_error * direction
    raise ArithmeticError("the date effects did not converge")


def _sum_over_entities(
    histories: DataFrame,
    days: np.ndarray,
    term_fn: Callable[[_Cells], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum a fixed-size vector over all entities: first within each task, then in a Spark aggregation."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (term_fn(_flatten(batch, days)) for batch in batches), np.zeros(size)
        )
        nonzero = np.flatnonzero(total)
        yield pa.record_batch({"position": nonzero, "amount": total[nonzero]})

    partial_sums = histories.select("cells").mapInArrow(
        sum_partition, "position long, amount double"
    )
    positions, amounts = (
        partial_sums.groupBy("position").sum("amount").toArrow().columns
    )
    return np.bincount(positions.to_numpy(), amounts.to_numpy(), size)


def _flatten(batch: pa.RecordBatch, days: np.ndarray) -> _Cells:
    cells = batch["cells"].flatten()
    entity = batch["cells"].value_parent_indices().to_numpy()
    rows = cells.field("rows").to_numpy()
    return _Cells(
        entity,
        np.searchsorted(days, cells.field("day").to_numpy()),
        rows,
        np.bincount(entity, rows),
    )
