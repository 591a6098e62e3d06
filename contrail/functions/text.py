"""Text cleaning for codes, flight numbers and status values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normalised status values, keyed by the lower-cased, trimmed provider text.
STATUS_GROUPS = {
    "expected": "scheduled",
    "scheduled": "scheduled",
    "delayed": "delayed",
    "departed": "departed",
    "cancelled": "cancelled",
    "canceled": "cancelled",
    "arrived": "arrived",
}
OTHER_STATUS = "other"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c) -> Column:
    """Airport and airline codes: blanks trimmed, upper case."""
    return F.upper(F.trim(_col(c)))


def clean_flight_number(c) -> Column:
    """Flight number upper-cased with every blank removed: ' b6 101' -> 'B6101'."""
    return F.replace(F.upper(F.trim(_col(c))), F.lit(" "), F.lit(""))


def title_case_words(c) -> Column:
    """Trimmed text with a capital after every non-letter, the rest lower case.

    'gate-closed' -> 'Gate-Closed', 'on time' -> 'On Time', 'a1b' -> 'A1B'.
    Spark's ``initcap`` only splits at spaces, so the text is cut into runs of
    letters and of other characters, and each letter run is capitalised.
    """
    text = F.trim(_col(c))
    runs = F.regexp_extract_all(text, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(runs, lambda r: F.when(
        r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    ).otherwise(r))
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def normalize_status(c) -> Column:
    """Map free-text provider status onto a small fixed vocabulary."""
    key = F.lower(F.trim(_col(c)))
    expr = None
    for raw, group in STATUS_GROUPS.items():
        expr = (F.when(key == raw, F.lit(group)) if expr is None
                else expr.when(key == raw, F.lit(group)))
    return expr.otherwise(F.lit(OTHER_STATUS))


def is_blank(c) -> Column:
    """True for empty or all-blank text (NULL stays NULL)."""
    return F.trim(_col(c)) == F.lit("")
