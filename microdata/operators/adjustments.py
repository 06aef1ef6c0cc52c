"""Adjusted statistics and releases of the clean rows: regression, participation weights, blurred places."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from microdata import profile
from microdata.operators.cleaning import parse_rows, survivor_struct
from microdata.operators.lookups import add_income_value, add_region

REFERENCE_REGION = "Sudeste"
FIT_SCHEMA = "ANO int, TERMO string, COEF double, ERRO double, N bigint"


def _inverse(matrix: list[list[int]]) -> list[list[Fraction]] | None:
    """Exact inverse of a small whole-number matrix, or None if its rows depend on each other."""
    n = len(matrix)
    rows = [[Fraction(x) for x in row] + [Fraction(i == j) for j in range(n)] for i, row in enumerate(matrix)]
    for k in range(n):
        pivot = next((i for i in range(k, n) if rows[i][k]), None)
        if pivot is None:
            return None
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i in range(n):
            if i != k and rows[i][k]:
                rows[i] = [x - rows[i][k] * y for x, y in zip(rows[i], rows[k])]
    return [row[n:] for row in rows]


def _fit(sums: pd.DataFrame) -> pd.DataFrame:
    """Least-squares fit of one year from the sums of its regions."""
    total = sums.drop(columns=["ANO", "REGIAO"]).sum()
    regions = sorted(r for r in sums["REGIAO"] if r != REFERENCE_REGION)
    terms, own = ["INTERCEPTO", "RENDA", "PRIVADA", *regions], sums.set_index("REGIAO")
    whole = [
        [total.n, total.x, total.p], [total.x, total.xx, total.xp], [total.p, total.xp, total.p],
        *[[own.n[r], own.x[r], own.p[r]] for r in regions],
    ]
    matrix = [[int(v) for v in row] + [0] * len(regions) for row in whole]
    for k, r in enumerate(regions, 3):
        for i, c in enumerate("nxp"):
            matrix[i][k] = int(own[c][r])
        matrix[k][k] = int(own.n[r])
    n, coefficients, errors = int(total.n), [None] * len(terms), [None] * len(terms)
    inverse = _inverse(matrix) if n > len(terms) else None
    if inverse:
        # Scores are summed less a constant, which the intercept gives back.
        products = [Fraction(v) for v in (total.y, total.xy, total.py, *[own.y[r] for r in regions])]
        exact = [sum(a * b for a, b in zip(row, products)) for row in inverse]
        rest = max(Fraction(total.yy) - sum(a * b for a, b in zip(exact, products)), Fraction(0))
        errors = [math.sqrt(rest / (n - len(terms)) * inverse[i][i]) for i in range(len(terms))]
        coefficients = [float(c) for c in exact]
        coefficients[0] += CENTRE
        coefficients[1], errors[1] = 1000 * coefficients[1], 1000 * errors[1]
    return pd.DataFrame({"ANO": sums["ANO"].iloc[0], "TERMO": terms, "COEF": coefficients, "ERRO": errors, "N": n})


CENTRE = 500


def score_regression(clean: DataFrame, income_codes: DataFrame) -> DataFrame:
    """Least-squares fit per year of the maths score on income, private schooling and region.

    Rows count whose school type is public or private and whose income code is
    known. One aggregate gives the sums of each year and region; a year's fit
    needs only those few rows. Income values are whole numbers, so that
    dependent terms are recognised exactly; they give nulls.
    """
    codes = income_codes.select("Q006")
    rows = clean.where(F.col("TP_ESCOLA").isin(profile.PUBLIC_SCHOOL, profile.PRIVATE_SCHOOL)).join(codes, "Q006", "left_semi")
    x, y = F.col("Q006_VALOR").cast("bigint"), F.col(profile.MATHS) - CENTRE
    p = (F.col("TP_ESCOLA") == profile.PRIVATE_SCHOOL).cast("int")
    sums = rows.groupBy("ANO", "REGIAO").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(p).alias("p"), F.sum(x * x).alias("xx"), F.sum(x * p).alias("xp"),
        F.sum(y).alias("y"), F.sum(x * y).alias("xy"), F.sum(p * y).alias("py"), F.sum(y * y).alias("yy"),
    )
    return sums.groupBy("ANO").applyInPandas(_fit, FIT_SCHEMA)


def participation_means(raw: DataFrame, income_codes: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Regional maths means in which participants also stand for like persons who stayed away.

    A person is a candidate key with a registration number and a state. Those
    with a valid maths score are participants, described by their clean row,
    others by the row that wins the survivor order. Persons are alike in year,
    region, school type and income value, and each participant weighs as many
    persons as there are alike for every participant among them.
    """
    known = raw.where(F.col("NU_INSCRICAO").isNotNull() & F.col("SG_UF_PROVA").isNotNull())
    rows = parse_rows(known).withColumn("valid", F.col("REASON").isNull())
    best = rows.groupBy(*profile.CANDIDATE_KEY).agg(F.max(survivor_struct(profile.LANDING_ORDER, [], "valid")).alias("s"))
    persons = best.select("ANO", "s.SG_UF_PROVA", "s.TP_ESCOLA", "s.Q006", F.when(F.col("s.__valid"), F.col("s.__omt")).alias("score"))
    placed = add_region(add_income_value(persons, income_codes), state_regions)
    alike = placed.groupBy("ANO", "REGIAO", "TP_ESCOLA", "Q006_VALOR").agg(
        F.count(F.lit(1)).alias("persons"), F.count("score").alias("present"), F.sum("score").alias("total")
    )
    stood_for = F.when(F.col("present") > 0, F.col("persons"))
    return alike.groupBy("ANO", "REGIAO").agg(
        F.sum("persons").alias("PESSOAS"), F.sum("present").alias("PARTICIPANTES"),
        F.sum(F.when(F.col("present") == 0, F.col("persons")).otherwise(0)).alias("SEM_PAR"),
        F.try_divide(F.sum("total"), F.sum("present")).alias("MEDIA_MT"),
        F.try_divide(F.sum(F.try_divide(F.col("total") * F.col("persons"), F.col("present"))), F.sum(stood_for)).alias("MEDIA_AJUSTADA"),
    )


PLACES = ("CO_MUNICIPIO_PROVA", "SG_UF_PROVA", "REGIAO")
TRAITS = ("ANO", "TP_FAIXA_ETARIA", "TP_SEXO", "TP_COR_RACA", "TP_ESCOLA")


def blurred_release(
    clean: DataFrame, least: int = 5, traits: Sequence[str] = TRAITS, places: Sequence[str] = PLACES
) -> DataFrame:
    """Rows in which nobody stands out among fewer than ``least`` others with equal traits and place.

    Each row keeps its place as exactly as that allows: first ``places`` as they
    are, then without the first, and so on (``NIVEL`` counts those left out).
    Rows that stand out even without a place are withheld. The rounds run over
    the distinct combinations and their counts, which are dealt out by traits
    once for all rounds. The rows are read once to count them and once to be
    released, so callers store rows that are costly to make.
    """
    keys = [*traits, *places]
    counted = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    found = counted.repartition(*traits).withColumn("NIVEL", F.when(F.col("n") >= least, 0))
    for level in range(1, len(places) + 1):
        alike = Window.partitionBy(*traits, *places[level:])
        left = F.sum(F.when(F.col("NIVEL").isNull(), F.col("n"))).over(alike)
        found = found.withColumn("NIVEL", F.coalesce("NIVEL", F.when(left >= least, level)))
    # Renamed, so that the combinations can meet the rows they were made of.
    found = found.where(F.col("NIVEL").isNotNull()).select(*[F.col(c).alias(f"g_{c}") for c in keys], "NIVEL")
    released = clean.join(found, [F.col(c).eqNullSafe(F.col(f"g_{c}")) for c in keys])
    hidden = {c: F.when(F.col("NIVEL") <= k, F.col(c)) for k, c in enumerate(places)}
    return released.withColumns(hidden).select(*clean.columns, "NIVEL")
