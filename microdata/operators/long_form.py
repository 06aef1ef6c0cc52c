"""Result tables of different shapes as rows of one table."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microdata.profile import YEAR

GROUP_COLUMNS = ("SG_UF_PROVA", "TP_ESCOLA", "REGIAO", "FAIXA_RENDA")


def long_form(tables: Mapping[str, DataFrame], texts: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """One row per table row and measure: ``RESULT, ANO, GRUPO, MEDIDA, VALOR``.

    ``ANO`` and ``GRUPO`` are the row's year and its other key (one of
    ``GROUP_COLUMNS``), null where the table has none. With ``texts``, text
    measures go to a further column ``TEXTO``; otherwise every measure must be
    a number. Null values keep their row. Columns named in ``by`` stay as they
    are, in front.
    """
    parts = []
    for name, table in tables.items():
        group = next((c for c in table.columns if c in GROUP_COLUMNS), None)
        measures = []
        for column, kind in table.dtypes:
            if column in (YEAR, group, *by):
                continue
            text = texts and kind == "string"
            measures.append(F.struct(
                F.lit(column).alias("MEDIDA"),
                F.lit(None).cast("double").alias("VALOR") if text else F.col(column).cast("double").alias("VALOR"),
                *([(F.col(column) if text else F.lit(None).cast("string")).alias("TEXTO")] if texts else []),
            ))
        parts.append(table.select(
            *by,
            F.lit(name).alias("RESULT"),
            (F.col(YEAR) if YEAR in table.columns else F.lit(None)).cast("int").alias(YEAR),
            (F.col(group) if group else F.lit(None)).cast("string").alias("GRUPO"),
            F.inline(F.array(*measures)),
        ))
    return functools.reduce(DataFrame.unionByName, parts)
