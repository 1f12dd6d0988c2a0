"""Compile measure and score specs into Spark expressions.

Bulk compilation emits SQL text in staged projections:

1. summands: each cell that takes part in a sum, with missing codes and
   NULL as 0 (computed once per cell, however many sums use it);
2. operands: each measure's numerator and denominator (a bare cell or a
   sum of summands), or its cleaned/raw value;
3. guarded ratios over the operands;
4. clamped rates;
5. scores over measure columns.

Each stage references the previous one by name, so no sum is evaluated twice
and every generated expression stays small; Catalyst keeps the stages apart
because their inputs are reused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.catalog.measures import MeasureSpec, cell_column
from tractwise.catalog.scores import ScoreSpec, Term
from tractwise.functions import missing as mv
from tractwise.functions.missing import q


def _summand(table: str, cell: int) -> str:
    """Name of a cell's NULL-safe summand column (missing codes and NULL as 0)."""
    return f"_s_{cell_column(table, cell)}"


def _operand_sql(table: str, cells_: Sequence[int], staged: bool = False) -> str:
    """One cell is the bare cell; several are the NULL-safe sum.

    ``staged`` sums precomputed summand columns, keeping generated code small.
    """
    if len(cells_) == 1:
        return q(cell_column(table, cells_[0]))
    if staged:
        return "(" + " + ".join(["0", *[q(_summand(table, c)) for c in cells_]]) + ")"
    return "(" + " + ".join(mv.summand(q(cell_column(table, c))) for c in cells_) + ")"


def _operands(spec: MeasureSpec, staged: bool = False) -> tuple[str, str]:
    t = spec.table
    if spec.form == "complement":
        total, part = q(cell_column(t, spec.denominator[0])), q(cell_column(t, spec.numerator[0]))
        return f"({total} - {part})", total
    return _operand_sql(t, spec.numerator, staged), _operand_sql(t, spec.denominator, staged)


def _value_sql(spec: MeasureSpec) -> str:
    cell = q(cell_column(spec.table, spec.numerator[0]))
    return cell if spec.form == "raw" else mv.cleaned(cell)


def measure_sql(spec: MeasureSpec) -> str:
    """The measure as one (nested) SQL expression over a cell matrix."""
    if spec.form in ("raw", "clean"):
        return f"CAST({_value_sql(spec)} AS DOUBLE)"
    n, d = _operands(spec)
    ratio = mv.ratio(n, d)
    body = ratio if spec.form == "ratio" else mv.clamped(f"({ratio})")
    return f"CAST({body} AS DOUBLE)"


def measure_column(spec: MeasureSpec) -> Column:
    """The measure as a column over a cell matrix (columns ``T_Ennn``)."""
    return F.expr(measure_sql(spec)).alias(spec.name)


def derive_measures(matrix: DataFrame, specs: Sequence[MeasureSpec], keys: Sequence[str] = ("geo_id",)) -> DataFrame:
    """``keys`` plus one column per measure, in staged projections."""
    k = [q(key) for key in keys]
    # Summands of every cell that takes part in a multi-cell sum, computed once.
    summed: dict[str, tuple[str, int]] = {}
    for s in specs:
        if s.form in ("rate", "ratio"):
            for cells_ in (s.numerator, s.denominator):
                if len(cells_) > 1:
                    for c in cells_:
                        summed.setdefault(_summand(s.table, c), (s.table, c))
    summands = [
        f"{mv.summand(q(cell_column(t, c)))} AS {q(name)}"
        for name, (t, c) in summed.items()
    ]
    matrix = matrix.selectExpr("*", *summands)

    ops: list[str] = [*k]
    for i, s in enumerate(specs):
        if s.form in ("raw", "clean"):
            ops.append(f"CAST({_value_sql(s)} AS DOUBLE) AS `_v{i}`")
        else:
            n, d = _operands(s, staged=True)
            ops += [f"CAST({n} AS DOUBLE) AS `_n{i}`", f"CAST({d} AS DOUBLE) AS `_d{i}`"]
    stage = matrix.selectExpr(*ops)

    ratios: list[str] = [*k]
    for i, s in enumerate(specs):
        if s.form in ("raw", "clean"):
            ratios.append(f"`_v{i}`")
        else:
            ratios.append(f"{mv.ratio(f'`_n{i}`', f'`_d{i}`')} AS `_r{i}`")
    stage = stage.selectExpr(*ratios)

    final: list[str] = [*k]
    for i, s in enumerate(specs):
        if s.form in ("raw", "clean"):
            final.append(f"`_v{i}` AS {q(s.name)}")
        elif s.form == "ratio":
            final.append(f"`_r{i}` AS {q(s.name)}")
        else:
            final.append(f"CAST({mv.clamped(f'`_r{i}`')} AS DOUBLE) AS {q(s.name)}")
    return stage.selectExpr(*final)


def term_sql(term: Term | str) -> str:
    if isinstance(term, str):
        return q(term)
    kind = term[0]
    if kind == "m":
        return q(term[1])
    if kind == "inv":
        return f"(1 - {term_sql(term[1])})"
    a, b = term_sql(term[1]), term_sql(term[2])
    if kind == "min":
        return f"least({a}, {b})"
    if kind == "max":
        return f"greatest({a}, {b})"
    if kind == "mean":
        return f"(({a} + {b}) / 2)"
    raise ValueError(f"unknown score term {term!r}")


def score_sql(spec: ScoreSpec) -> str:
    """Weighted sum of the score's terms, left to right, over measure columns."""
    return f"CAST({mv.weighted([(w, term_sql(t)) for w, t in spec.terms])} AS DOUBLE)"


def score_column(spec: ScoreSpec) -> Column:
    return F.expr(score_sql(spec)).alias(spec.name)


def derive_scores(df: DataFrame, specs: Sequence[ScoreSpec]) -> DataFrame:
    """Append one column per score (measures must be columns of ``df``)."""
    return df.selectExpr("*", *[f"{score_sql(s)} AS {q(s.name)}" for s in specs])
