"""Landed survey cells -> current cell values.

A *block* is all cells of one (geography, summary table) landed at one time.
Later landings of a block supersede earlier ones entirely: a line that the
latest block lacks is absent, even if an earlier block had it. Exact repeats
of rows count once.

Two shapes are produced:

* ``current_cells``: long, one row per current (geo_id, table_id, line);
  the published current-cell table.
* ``cell_matrix``: wide, one row per geography with one double column per
  requested cell (``B17001_E002``); the input of measure formulas.

Both first gather the cells of a block into one row for every ``WIDTH`` lines, where
they are read. That needs no shuffle and, unlike a hash aggregation, hardly any memory,
since files hold a block's cells one after another; cells that lie apart only give more
rows. What is shuffled, once, and sorted are such rows, far fewer than the landed ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.catalog.measures import cell_column
from tractwise.functions.text import is_bad_number, parse_number, table_id_from_name
from tractwise.operators.blocks import BLOCK, gather

CELL_COLUMNS = ("geo_id", "table_id", "line", "estimate", "margin", "landed_at", "src_file_name")
#: Lines of a block that share a row while they are dealt out, one for each bit of a long.
WIDTH = 64
#: Groups of geographies that a table's cells are dealt out by.
GEO_GROUPS = 64
#: Landed rows whose cells one task takes, about, after they are dealt out.
TASK_ROWS = 2_000_000


def with_table_id(cells: DataFrame) -> DataFrame:
    """Add ``table_id`` derived from ``src_file_name``."""
    return cells.withColumn("table_id", table_id_from_name("src_file_name"))


def geo_group() -> Column:
    """The group of a geography."""
    return F.pmod(F.xxhash64("geo_id"), F.lit(GEO_GROUPS)).cast("int")


def with_spans(rows: DataFrame) -> DataFrame:
    """Rows with the ``span`` of ``WIDTH`` lines that their line is in, and its ``slot`` there."""
    line = F.col("line")
    return rows.select("*", F.shiftright(line, 6).alias("span"), F.coalesce(line.bitwiseAND(WIDTH - 1), F.lit(0)).alias("slot"))


def line_of_slot() -> Column:
    """The line that ``span`` and ``slot`` stand for."""
    return (F.col("span") * WIDTH + F.col("slot")).cast("int")


def gathered(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """Rows for each ``span`` of a block in a file: bit k of ``present`` tells whether the row
    has a cell at ``slot`` k, whose values are at place k of the arrays named like them.

    Rows of one file and block with the same line are copies. A span whose cells lie
    apart has several rows.
    """
    types = dict(rows.dtypes)
    schema = "geo_id string, table_id string, src_file_name string, landed_at timestamp, span int, present long, "
    return rows.select(*BLOCK, "span", "slot", *values).mapInArrow(gather(values), schema + ", ".join(f"{v} array<{types[v]}>" for v in values))


def dealt(blocks: DataFrame, landed: int, *keys: str) -> DataFrame:
    """Gathered rows dealt out by ``keys``. The more rows have ``landed``, the more parts
    there are beyond the usual number, so that a task's share stays as large as it is."""
    parts = -(-landed // TASK_ROWS)
    usual = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(parts, *keys) if parts > usual else blocks.repartition(*keys)


def _current(blocks: DataFrame, table: Sequence[str]) -> DataFrame:
    """The gathered rows of the latest block of each geography and table, which the
    columns ``table`` tell apart. Of several rows with one line, only one keeps it: one of
    the file with the largest name."""
    order = F.desc("src_file_name")
    whole = Window.partitionBy(*table).orderBy("span", order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    latest = blocks.withColumn("_latest", F.max("landed_at").over(whole)).where("landed_at = _latest").drop("_latest")
    before = Window.partitionBy(*table, "span").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.bit_or("present").over(before), F.lit(0))
    return latest.withColumn("_taken", taken).withColumn("present", F.expr("present & ~_taken")).drop("_taken")


def _has(slot: str) -> str:
    return f"shiftright(present, {slot}) & 1 = 1"


def spread(blocks: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per present cell: ``keys``, ``slot`` and the values."""
    first, *others = values
    cells = blocks.select(*keys, "present", *others, F.posexplode(first).alias("slot", first)).where(_has("slot"))
    return cells.select(*keys, "slot", first, *(F.get(v, "slot").alias(v) for v in others))


def cell_places(needed: Mapping[str, Sequence[int]]) -> dict[tuple[str, int], int]:
    """A number for each requested cell. Every table starts a new span of ``WIDTH`` numbers."""
    places, start = {}, 0
    for table, lines in needed.items():
        own = sorted(set(lines))
        places |= {(table, line): start + k for k, line in enumerate(own)}
        start += -(-len(own) // WIDTH) * WIDTH
    return places


def requested_blocks(cells: DataFrame, needed: Mapping[str, Sequence[int]], margins: bool = False) -> DataFrame:
    """The requested cells of every landed block, gathered by their places and dealt out by ``geo_id``.

    Blocks without any requested cell have a row too: they still tell when the
    table's latest block landed. Landed rows are filtered by the names of the tables'
    files, which the scan can push down; there is one name for each landed file.
    Stored rows have ``table_id`` as a partition.
    """
    spark, places = cells.sparkSession, cell_places(needed)
    tables = {}
    for table, lines in needed.items():
        by_line = [places.get((table, line)) for line in range(max(lines) + 1)]
        tables[table] = (table, by_line, places[table, min(lines)] // WIDTH)
    key, wanted = "table_id", [(table, *row) for table, row in tables.items()]
    if key in cells.columns:
        landed = cells.where(F.col(key).isin(*tables)).count()
    else:
        # A filter by table would be moved below the count, where every landed row's name is taken apart.
        key, names = "src_file_name", with_table_id(cells.groupBy("src_file_name").agg(F.count(F.lit(1)).alias("n"))).collect()
        names = [r for r in names if r["table_id"] in tables]
        wanted, landed = [(r["src_file_name"], *tables[r["table_id"]]) for r in names], sum(r["n"] for r in names)
    files = spark.createDataFrame(wanted, "_key string, _table string, places array<int>, first int")
    number = F.col if dict(cells.dtypes)["estimate"] == "double" else parse_number
    values = {"value": number("estimate"), **({"margin": number("margin")} if margins else {})}
    found = cells.where(F.col(key).isin(*[w[0] for w in wanted])).join(F.broadcast(files), F.col(key) == F.col("_key"))
    rows = found.select(
        "geo_id", F.col("_table").alias("table_id"), "src_file_name", "landed_at", "first", F.get("places", "line").alias("place"), *(v.alias(n) for n, v in values.items())
    )
    span, slot = F.coalesce(F.shiftright("place", 6), "first").alias("span"), F.col("place").bitwiseAND(WIDTH - 1).alias("slot")
    blocks = gathered(rows.select("geo_id", "table_id", "src_file_name", "landed_at", span, slot, *values), list(values))
    return dealt(blocks, landed, "geo_id")


def current_by_geography(cells: DataFrame, needed: Mapping[str, Sequence[int]]) -> DataFrame:
    """One row per geography: ``geo_id`` and ``blocks``, its gathered current ``value`` and
    ``margin`` of the requested cells, by the places of :func:`cell_places`."""
    current = _current(requested_blocks(cells, needed, margins=True), ["geo_id", "table_id"])
    # A geography has a row or few for each requested table.
    return current.groupBy("geo_id").agg(F.collect_list(F.struct("span", "present", "value", "margin")).alias("blocks"))


def cell_matrix(
    cells: DataFrame, needed: Mapping[str, Sequence[int]], change: Callable[[DataFrame], DataFrame] | None = None, keys: Sequence[str] = ("geo_id",)
) -> DataFrame:
    """Wide matrix of current estimates: ``geo_id`` plus one column per cell.

    A cell is the value of its line in the latest block of its table for that
    geography; NULL when the block is absent, the latest block lacks the line,
    or the text is not a number. Missing-value codes stay as numbers.

    ``change`` may alter the landed blocks, by their ``geo_id`` and ``landed_at``,
    before the latest ones are found. It may add columns that tell versions of a
    geography apart; named in ``keys`` after ``geo_id``, they give each version a row,
    made where the blocks of the geography lie already.
    """
    blocks = requested_blocks(cells, needed)
    current = _current(change(blocks) if change else blocks, [*keys, "table_id"])
    # Only one row keeps a cell.
    kept = current.select(*keys, "span", F.expr(f"transform(value, (v, k) -> CASE WHEN {_has('k')} THEN v END)").alias("value"))
    places = cell_places(needed)
    columns = [(cell_column(t, ln), *divmod(places[t, ln], WIDTH)) for t, lines in needed.items() for ln in lines]
    return kept.groupBy(*keys).agg(*(F.max(F.when(F.col("span") == span, F.get("value", F.lit(slot)))).alias(name) for name, span, slot in columns))


def typed_cells(cells: DataFrame) -> DataFrame:
    """Landed rows with ``table_id`` and estimate/margin read as doubles."""
    df = with_table_id(cells)
    return df.select(
        "geo_id",
        "table_id",
        F.col("line").cast("int").alias("line"),
        parse_number("estimate").alias("estimate"),
        parse_number("margin").alias("margin"),
        "landed_at",
        "src_file_name",
    )


def current_cells(cells: DataFrame, values: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per current cell (columns ``CELL_COLUMNS``).

    For every (geo_id, table_id) the block with the latest ``landed_at`` wins,
    whatever files its rows came in; exact repeats count once; superseded blocks
    never appear. When two files of one block carry the same line, the larger
    file name's row counts. Geographies outside any spine are kept.

    ``values`` are numbers to give in place of estimate and margin, made from the typed
    cells; only they are shuffled.
    """
    typed = typed_cells(cells)
    return latest_blocks(typed.withColumns(values), list(values)) if values else latest_blocks(typed)


def latest_blocks(typed: DataFrame, values: Sequence[str] = ("estimate", "margin")) -> DataFrame:
    """The rows of each (geo_id, table_id) with its latest ``landed_at``.

    They come dealt out by table and group of geographies, ready to be written by either.
    """
    blocks = gathered(with_spans(typed), values).withColumn("geo_group", geo_group())
    current = _current(dealt(blocks, typed.count(), "table_id", "geo_group"), ["table_id", "geo_group", "geo_id"])
    long = spread(current, ["geo_id", "table_id", "span", "landed_at", "src_file_name"], values)
    return long.withColumn("line", line_of_slot()).select("geo_id", "table_id", "line", *values, "landed_at", "src_file_name")


def quarantine_rows(cells: DataFrame) -> DataFrame:
    """Landed rows whose estimate or margin text is present but not a number.

    One row per offending (row, column): the raw row plus ``bad_column`` and
    ``reason``. Such values are NULL in the current-cell table.
    """
    columns = ("geo_id", "src_file_name", "line", "estimate", "margin", "landed_at")
    bad = F.array_compact(F.array(*(F.when(is_bad_number(c), F.lit(c)) for c in ("estimate", "margin"))))
    return cells.select(*columns, F.explode(bad).alias("bad_column")).withColumn("reason", F.lit("not a number"))
