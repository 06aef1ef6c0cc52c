"""Column expressions, all built from native Spark functions."""

from microdata.functions.codes import (
    clear_sentinels,
    income_band,
    is_blank,
    normalise_name,
    region_of,
)
from microdata.functions.scores import FLOAT_GRAMMAR, overall_score, parse_score

__all__ = [
    "FLOAT_GRAMMAR",
    "clear_sentinels",
    "income_band",
    "is_blank",
    "normalise_name",
    "overall_score",
    "parse_score",
    "region_of",
]
