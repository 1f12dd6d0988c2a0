"""Key, name and date helpers for the survey's files, as column expressions.

File names carry meaning in this workload: a summary file's stem ends in its
table id, a center-of-population file's stem in its geography level, and a
delineation workbook's stem in its vintage year. These helpers derive that
information on the executors instead of in driver-side Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Field texts that the usual spreadsheet/CSV readers treat as missing.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A decimal number with optional sign and exponent, or a non-finite spelling.
NUMBER_PATTERN = r"^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_stem(name: ColumnLike) -> Column:
    """File name without folders and without its last extension.

    Plain string functions, no regular expression: this runs once per landed
    row, so it must be cheap.
    """
    base = F.substring_index(_col(name), "/", -1)
    ext = F.substring_index(base, ".", -1)
    cut = F.length(base) - F.length(ext) - F.lit(1)
    return F.when(F.instr(base, ".") > 0, F.substring(base, F.lit(1), cut)).otherwise(base)


def table_id_from_name(name: ColumnLike) -> Column:
    """Summary-table id: the stem's last hyphen-separated part, upper-cased.

    ``acsdt5y2023-b17001.dat`` -> ``B17001``.
    """
    return F.upper(F.substring_index(file_stem(name), "-", -1))


def level_from_name(name: ColumnLike) -> Column:
    """Geography level of a center-of-population file: the stem's last two
    characters, lower-cased (``CenPop2020_Mean_BG.txt`` -> ``bg``)."""
    return F.lower(F.right(file_stem(name), F.lit(2)))


def year_end(year: ColumnLike) -> Column:
    """December 31 of an integer (or integer text) year; NULL when the text is
    not a year."""
    return F.make_date(_col(year).try_cast("int"), F.lit(12), F.lit(31))


def vintage_from_stem_chars(name: ColumnLike, start: int = 7, length: int = 4) -> Column:
    """December 31 of the year in stem characters ``start``..``start+length-1``
    (1-based; ``CenPop2020_...`` -> 2020-12-31)."""
    return year_end(F.substring(file_stem(name), start, length))


def vintage_from_stem_tail(name: ColumnLike) -> Column:
    """December 31 of the year formed by the stem's last four characters
    (``list1_2023.xlsx`` -> 2023-12-31)."""
    return year_end(F.right(file_stem(name), F.lit(4)))


def parse_number(text: ColumnLike) -> Column:
    """Estimate text -> double; NULL for NULL or text that is not a number.

    Missing-value codes are numbers and stay as numbers.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_bad_number(text: ColumnLike) -> Column:
    """True when text is present but not a number (for quarantine)."""
    return _col(text).isNotNull() & parse_number(text).isNull()


def parse_count(text: ColumnLike, what: str = "count") -> Column:
    """Strict 64-bit integer parse; text that is not an integer fails the job."""
    t = _col(text)
    ok = t.rlike(INTEGER_PATTERN)
    parsed = F.when(ok, t.try_cast("long"))
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"not an integer {what}: "), F.coalesce(t, F.lit("NULL")))),
    ).otherwise(parsed)


def second_token(text: ColumnLike, what: str = "name") -> Column:
    """Second whitespace-separated token; text without one fails the job.

    Runs of spaces count as one separator; leading and trailing spaces are
    ignored (``"ZCTA5  00601 "`` -> ``00601``).
    """
    tok = F.regexp_extract(_col(text), r"^\s*\S+\s+(\S+)", 1)
    return F.when(
        tok == "",
        F.raise_error(F.concat(F.lit(f"no second token in {what}: "), F.coalesce(_col(text), F.lit("NULL")))),
    ).otherwise(tok)


def build_fips(*parts: ColumnLike) -> Column:
    """Concatenate code parts without padding; NULL when any part is NULL."""
    return F.concat(*[_col(p) for p in parts])


def null_missing_tokens(text: ColumnLike, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when the whole text is one of ``tokens``; other text kept byte for byte."""
    t = _col(text)
    return F.when(t.isin(*tokens), F.lit(None).cast("string")).otherwise(t)


def run_date(value: _dt.date | None = None) -> Column:
    """The load date: a fixed date when given (tests, backfills), else today."""
    return F.lit(value) if value is not None else F.current_date()


def decoded_file_name() -> Column:
    """Base name of the file a row was read from, URL-decoded.

    ``_metadata.file_name`` is percent-encoded; a literal ``+`` must survive
    the decoding, so it is protected before ``url_decode``.
    """
    raw = F.col("_metadata.file_name")
    return F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))
