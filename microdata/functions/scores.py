"""Score parsing and derived scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from microdata import profile

# Decimal floating-point text, optionally signed, with an optional exponent,
# or one of the not-a-number and infinity names; surrounding white space is
# allowed. Anything else (thousands separators, type suffixes such as "5d",
# hex, digit separators) is not a number. ``parse_score`` implements this
# grammar without a regular expression; the pattern states it for readers
# and for references written in SQL.
FLOAT_GRAMMAR = (
    r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|(?i:nan|[+-]?inf|[+-]?infinity))\s*$"
)

# Characters of a decimal float and the white space around it.
# What a cast to a number ignores around it: the space and all control characters.
_BLANKS = "".join(map(chr, range(33)))
_DECIMAL_CHARS = "0123456789+-.eE \t\n\r\f\u000b"
_NAN_NAMES = ("nan",)
_POS_INF_NAMES = ("inf", "+inf", "infinity", "+infinity")
_NEG_INF_NAMES = ("-inf", "-infinity")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_score(text: str | Column) -> Column:
    """Score text to double.

    Every double quote is deleted and every comma becomes a point, then the
    trimmed text is read as a floating-point number: ``"545,2"`` is 545.2,
    ``NaN`` is not-a-number, ``1.000,0`` (thousands separator), ``abc`` and
    empty text are null.

    Spark's cast also reads Java forms such as ``5d`` or hex floats, so the
    cast is applied only to text made of decimal-float characters, where it
    accepts exactly the decimal grammar; the special names are mapped
    explicitly. Only ``translate`` and ``try_cast`` run per row.
    """
    cleaned = F.translate(_col(text), ',"', ".")
    decimal_only = F.length(F.translate(cleaned, _DECIMAL_CHARS, "")) == 0
    name = F.lower(F.btrim(cleaned, F.lit(_BLANKS)))
    return (
        F.when(decimal_only, cleaned.try_cast("double"))
        .when(name.isin(*_NAN_NAMES), F.lit(float("nan")))
        .when(name.isin(*_POS_INF_NAMES), F.lit(float("inf")))
        .when(name.isin(*_NEG_INF_NAMES), F.lit(float("-inf")))
    )


def overall_score(columns: Sequence[str] = profile.SCORE_COLUMNS) -> Column:
    """Mean of the given score columns; null when any of them is null."""
    total = F.col(columns[0])
    for c in columns[1:]:
        total = total + F.col(c)
    return total / F.lit(float(len(columns)))
