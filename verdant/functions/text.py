"""Text predicates used by the integrity checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased, trimmed spellings that stand for a missing value.
NULL_SPELLINGS = ["", "none", "null", "nan", "na"]

# A number written as text: sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def base_form(c: Column) -> Column:
    """Lower case, keeping only Unicode letters and digits."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "")


def is_special(c: Column) -> Column:
    """At least one non-space character and no letter or digit."""
    return F.regexp_like(c, F.lit(r"\S")) & ~F.regexp_like(c, F.lit(r"[\p{L}\p{N}]"))


def is_numeric_text(c: Column) -> Column:
    """The trimmed value is a number written as text."""
    return F.regexp_like(trim_spaces(c), F.lit(NUMERIC_TEXT))


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalised_station(c: Column) -> Column:
    """Station code without surrounding white space, upper-cased."""
    return F.upper(trim_spaces(c))
