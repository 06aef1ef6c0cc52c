"""Code handling: sentinels, bands, region lookups and text normalisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from microdata import profile


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: str | Column) -> Column:
    """True for empty or white-space-only text, null for null."""
    return _col(text).rlike(r"^\s*$")


def clear_sentinels(
    text: str | Column, sentinels: Sequence[str] = profile.INCOME_SENTINELS
) -> Column:
    """Null when the whole value is a sentinel or blank; otherwise unchanged.

    Nothing is trimmed or case-folded, so ``" B"`` and ``"c"`` stay as they are.
    """
    c = _col(text)
    return F.when(~(c.isin(*sentinels) | is_blank(c)), c)


def income_band(
    value: str | Column, bands: Sequence[tuple[int | None, str]] = profile.INCOME_BANDS
) -> Column:
    """Label of the first band whose inclusive upper edge holds ``value``."""
    v = _col(value)
    expr = None
    for edge, label in bands:
        if edge is None:
            return expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
        cond = v <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def region_of(
    state: str | Column,
    regions: Mapping[str, str] = profile.STATE_REGIONS,
    default: str = profile.UNKNOWN_REGION,
) -> Column:
    """Region of an exact state code from a fixed mapping, else ``default``.

    Used where no state table is at hand; the table-driven lookup in
    :mod:`microdata.operators.lookups` gives the same result.
    """
    pairs = []
    for k, v in regions.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(state)), F.lit(default))


def normalise_name(text: str | Column) -> Column:
    """Trim, collapse inner white space to one space and lower-case.

    Spark's ``lower`` follows full Unicode case rules, so accents are kept and
    ``É`` becomes ``é``.
    """
    collapsed = F.regexp_replace(_col(text), r"\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))
