"""Margins of error of derived measures, by the survey's approximation formulas.

Every measure is a value cell or a ratio of two operands, each one cell or a sum
of cells. A geography's cells are first added up to the operands of all
measures: their values and summed squared margins. Values and margins then follow
from the operands alone. All of that happens where the cells of a geography lie
already, so it needs no shuffle beyond that of the cells.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.catalog.measures import MeasureSpec, required_cells
from tractwise.functions import missing as mv
from tractwise.functions.missing import SENTINELS
from tractwise.operators.cells import cell_places, current_by_geography
from tractwise.operators.operands import add_up

#: The margin code of an estimate that is controlled to a known total: it has no sampling error.
CONTROLLED = -555555555
#: Two squared errors that differ by less than this share are equal up to rounding.
ROUNDING = 1e-12


def operands(cells: DataFrame, specs: Sequence[MeasureSpec]) -> DataFrame:
    """Per geography with any cell: ``geo_id`` and ``parts``, the numerator and the
    denominator of each measure in turn.

    Each has its ``total``, the ``square`` of its margin, for a single cell its
    ``margin``, and ``unsure``: whether a margin it needs is missing, or the
    estimate of a cell that stands alone.
    """
    needed = required_cells(specs)
    places = cell_places(needed)
    column = np.zeros(max(places.values()) + 1, dtype=np.int64)
    column[list(places.values())] = np.arange(len(places))
    used = [[int(column[places[s.table, line]]) for line in lines] for s in specs for lines in (s.numerator, s.denominator)]
    schema = "geo_id string, parts array<struct<total: double, square: double, margin: double, unsure: boolean>>"
    return current_by_geography(cells, needed).mapInArrow(add_up(used, column, SENTINELS, CONTROLLED), schema)


def values_and_margins(cells: DataFrame, specs: Sequence[MeasureSpec]) -> DataFrame:
    """Per geography with any cell: ``geo_id`` and ``found``, the ``value`` and ``moe`` of each measure in turn."""
    return operands(cells, specs).select("geo_id", value_and_margin("parts", specs).alias("found"))


def value_and_margin(parts: str, specs: Sequence[MeasureSpec]) -> Column:
    """``value`` and ``moe`` of all measures from a geography's operands.

    The value is the same as in the profile. The margin is NULL where the value is,
    or where an operand is unsure.
    """

    def staged(**fields: str) -> str:
        return "named_struct(" + ", ".join(f"'{k}', {v}" for k, v in fields.items()) + ")"

    def then(struct: str, result: str) -> str:
        """``result`` over the fields of ``struct``, which is evaluated once."""
        return f"element_at(transform(array({struct}), o -> {result}), 1)"

    n, d = f"{parts}[2 * k]", f"{parts}[2 * k + 1]"
    over = mv.ratio("o.n", "o.d")
    part_over = mv.ratio("(o.d - o.n)", "o.d")
    value = (
        f"CASE form WHEN 'raw' THEN o.n WHEN 'clean' THEN {mv.cleaned('o.n')} WHEN 'ratio' THEN {over} "
        f"WHEN 'complement' THEN {mv.clamped(f'({part_over})')} ELSE {mv.clamped(f'({over})')} END"
    )
    share = "o.n / CASE WHEN o.d > 0 THEN o.d END"
    first = then(
        staged(n=f"{n}.total", d=f"{d}.total", a=f"{n}.square", b=f"{d}.square"), staged(value=f"CAST({value} AS DOUBLE)", d="o.d", a="o.a", lost=f"pow({share}, 2) * o.b")
    )
    squared = f"CASE WHEN abs(o.a - o.lost) <= {ROUNDING!r}D * o.a THEN 0D WHEN o.a > o.lost THEN o.a - o.lost ELSE o.a + o.lost END"
    sure = f"o.value IS NOT NULL AND NOT {n}.unsure AND NOT {d}.unsure"
    error = f"CASE WHEN {sure} THEN CASE WHEN form IN ('raw', 'clean') THEN {n}.margin ELSE sqrt({squared}) / o.d END END"
    forms = ", ".join(f"'{s.form}'" for s in specs)
    return F.expr(f"transform(array({forms}), (form, k) -> {then(first, staged(value='o.value', moe=error))})")
