"""Summary-level labels.

A geography's summary level is a three-character code (``050`` county,
``140`` tract, ...). ``sumlevel_labels.tsv`` beside this module lists the
published codes and their labels, one ``code<TAB>label`` line per code, in code
order; labels are kept byte for byte, trailing spaces included.

The lookup is a literal ``map`` expression evaluated inside the JVM: no Python
UDF, no join, no broadcast. Codes are matched exactly, so an unpadded code
(``50``), an unlisted code or NULL gives ``Unknown``.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
_LABEL_FILE = Path(__file__).with_name("sumlevel_labels.tsv")


@lru_cache(maxsize=1)
def sumlevel_labels() -> dict[str, str]:
    """The packaged code -> label list."""
    labels: dict[str, str] = {}
    with _LABEL_FILE.open(encoding="utf-8") as fh:
        for raw in fh:
            line = raw.rstrip("\n")
            if not line:
                continue
            code, label = line.split("\t", 1)
            labels[code] = label
    return labels


def label_summary_level(code: Column | str, labels: dict[str, str] | None = None) -> Column:
    """Label of a summary-level code; ``Unknown`` for NULL or unlisted codes."""
    table = sumlevel_labels() if labels is None else labels
    c = F.col(code) if isinstance(code, str) else code
    mapping = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, c), F.lit(UNKNOWN))


def is_known_summary_level(code: Column | str, labels: dict[str, str] | None = None) -> Column:
    """True when the code is listed (exact text), False otherwise (NULL included)."""
    table = sumlevel_labels() if labels is None else labels
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(c.isin(*table.keys()), F.lit(False))
