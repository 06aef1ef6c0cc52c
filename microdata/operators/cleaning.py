"""Cleaning of raw candidate rows into the clean yearly table.

Steps, in order: select the used columns by name; parse the four scores;
clear income sentinels; reject rows without a registration number, a state
or a valid maths score (0 to 1000 inclusive); keep one survivor per
(ANO, NU_INSCRICAO, NU_ANO); look up the income value and the region.

Validation counts before deduplication, so an invalid row never displaces
its valid twin. Deduplication is a single aggregate: each key keeps the
maximum of a struct that lists validity first, then the survivor order
(latest landing, largest file id, largest maths score, then the remaining
output values read left to right as text, nulls lowest) and the payload
after it. Spark orders struct fields left to right with nulls lowest, which
is exactly that rule: any valid copy beats every invalid one, and a key
whose best copy is invalid is dropped after the aggregate. Keeping validity
inside the aggregate rather than filtering first means each score is parsed
once per row (a filter on parsed values would be evaluated again below the
projection). The aggregate combines rows map-side before the shuffle, so a
key repeated many times costs one row per map task; plain null checks on
raw columns still reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microdata import profile
from microdata.functions import clear_sentinels, parse_score
from microdata.operators.lookups import add_income_value, add_region

# Rejection reasons, in the order they are tested.
MISSING_ID = "missing_id"
MISSING_STATE = "missing_state"
MISSING_MATHS = "missing_maths"
MATHS_OUT_OF_RANGE = "maths_out_of_range"
DUPLICATE = "duplicate"
KEPT = "kept"
REASONS = (MISSING_ID, MISSING_STATE, MISSING_MATHS, MATHS_OUT_OF_RANGE, DUPLICATE)

_TEXT_TIEBREAK = ("NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC")


def parse_rows(
    raw: DataFrame,
    *,
    order: Sequence[str] = profile.LANDING_ORDER,
    carry: Sequence[str] = (),
    maths_range: tuple[float, float] = profile.MATHS_RANGE,
) -> DataFrame:
    """Typed rows before validation, with ``REASON``: the first rule a row fails.

    ``REASON`` is null for a valid row. ``order`` names the landing columns
    that rank copies of a key; ``carry`` names raw columns kept as they are.
    """
    lo, hi = maths_range
    maths = parse_score("NU_NOTA_MT")
    cols = [F.col(profile.YEAR).cast("int").alias(profile.YEAR)]
    cols += [F.col(c) for c in order]
    cols += [F.col(c) for c in ("NU_INSCRICAO", "NU_ANO", "SG_UF_PROVA", "TP_ESCOLA")]
    cols.append(clear_sentinels("Q006").alias("Q006"))
    cols += [parse_score(c).alias(c) for c in profile.SCORE_COLUMNS]
    cols += [F.col(c) for c in carry if c not in order]
    reason = (
        F.when(F.col("NU_INSCRICAO").isNull(), F.lit(MISSING_ID))
        .when(F.col("SG_UF_PROVA").isNull(), F.lit(MISSING_STATE))
        .when(maths.isNull() | F.isnan(maths), F.lit(MISSING_MATHS))
        .when((maths < F.lit(lo)) | (maths > F.lit(hi)), F.lit(MATHS_OUT_OF_RANGE))
    )
    cols.append(reason.alias("REASON"))
    return raw.select(*cols)


def survivor_struct(
    order: Sequence[str], payload: Sequence[str], valid: str | None = None
) -> Column:
    """Struct whose maximum is the survivor of a key's copies (valid copies first)."""
    fields = [F.col(valid).alias("__valid")] if valid else []
    fields += [F.col(c).alias(f"__o{i}") for i, c in enumerate(order)]
    fields.append(F.col(profile.MATHS).alias("__omt"))
    fields += [F.col(c) for c in ("SG_UF_PROVA", "TP_ESCOLA", "Q006")]
    fields += [F.col(c).cast("string").alias(f"__t_{c}") for c in _TEXT_TIEBREAK]
    fields += [F.col(c) for c in payload]
    return F.struct(*fields)


def keep_survivors(
    valid: DataFrame,
    *,
    order: Sequence[str] = profile.LANDING_ORDER,
    carry: Sequence[str] = (),
    key: Sequence[str] = profile.CANDIDATE_KEY,
    keep_order: bool = False,
    valid_flag: str | None = None,
) -> DataFrame:
    """One row per key: the copy that wins the survivor order.

    With ``valid_flag``, rows are flagged rather than pre-filtered: the best
    valid copy wins and keys without one are dropped. Returns the key, the
    six cleaned output values, the carried columns and, with
    ``keep_order``, the landing columns. The side scores are shuffled only as
    the texts that rank them, which read back as the same numbers.
    """
    payload = [c for c in carry if c not in order]
    best = valid.groupBy(*key).agg(F.max(survivor_struct(order, payload, valid_flag)).alias("__s"))
    if valid_flag:
        best = best.where(F.col("__s.__valid"))
    cols = [F.col(k) for k in key]
    if keep_order:
        cols += [F.col(f"__s.__o{i}").alias(c) for i, c in enumerate(order)]
    cols += [F.col(f"__s.{c}").alias(c) for c in ("SG_UF_PROVA", "TP_ESCOLA", "Q006")]
    cols += [F.col(f"__s.__t_{c}").cast("double").alias(c) for c in _TEXT_TIEBREAK]
    cols.append(F.col("__s.__omt").alias(profile.MATHS))
    cols += [F.col(f"__s.{c}").alias(c) for c in carry if c not in order]
    return best.select(*cols)


def clean_records(
    raw: DataFrame,
    income_codes: DataFrame,
    state_regions: DataFrame,
    *,
    order: Sequence[str] = profile.LANDING_ORDER,
    carry: Sequence[str] = (),
    keep_order: bool = False,
    income_default: int | None = profile.DEFAULT_INCOME_VALUE,
) -> DataFrame:
    """The clean yearly table from raw candidate rows.

    ``raw`` holds ``ANO``, the landing columns named by ``order`` and the nine
    used text columns; other columns are ignored unless named in ``carry``,
    in which case each clean row takes them from its surviving raw row, and
    copies equal in every output value are told apart by the carried
    columns in file order (largest first, nulls lowest).
    Missing, sentinel and unmapped income codes get ``income_default``; with
    None such rows are dropped before copies are compared.
    """
    # Plain null checks on the raw columns reach the Parquet scan as pushed
    # filters; the parsed-score checks follow in the reason column.
    required = F.col("NU_INSCRICAO").isNotNull() & F.col("SG_UF_PROVA").isNotNull() & F.col(
        profile.MATHS
    ).isNotNull()
    src = raw.where(required)
    if income_default is None:
        known = income_codes.select(F.col("Q006").alias("__known"))
        src = src.join(known, F.col("Q006") == F.col("__known"), "left_semi")
    carried = [c for c in carry if c not in order]
    payload: list[str] = []
    if carried:
        # Copies equal in every output value may differ in carried columns;
        # those columns, in file order, decide between them. Copies equal in
        # the carried columns too give the same output whichever survives,
        # so no other raw column needs to travel through the shuffle.
        tiebreak = [c for c in profile.RAW_TEXT_COLUMNS if c in carried]
        src = src.select("*", *[F.col(c).alias(f"__r_{c}") for c in tiebreak])
        payload = [f"__r_{c}" for c in tiebreak]
        payload += [c for c in carried if c not in tiebreak]
    rows = parse_rows(src, order=order, carry=payload)
    flagged = rows.withColumn("__ok", F.col("REASON").isNull()).drop("REASON")
    kept = keep_survivors(flagged, order=order, carry=payload, keep_order=keep_order, valid_flag="__ok")
    kept = kept.select(
        "*", *[F.col(f"__r_{c}").alias(c) for c in carried if f"__r_{c}" in payload]
    )
    kept = add_income_value(kept, income_codes, default=income_default)
    kept = add_region(kept, state_regions)
    out = list(profile.CLEAN_COLUMNS)
    if keep_order:
        out += list(order)
    out += [c for c in carried if c not in out]
    return kept.select(*out)


def valid_rows(
    raw: DataFrame, income_codes: DataFrame, state_regions: DataFrame, *, order: Sequence[str] = profile.LANDING_ORDER
) -> DataFrame:
    """Every valid raw row in the clean table's columns and those of ``order``, copies of a key included.

    Needs no grouping, so it works on streams too. The survivors of these rows
    are the rows of :func:`clean_records`.
    """
    rows = parse_rows(raw.where(has_required()), order=order).where(F.col("REASON").isNull())
    rows = add_region(add_income_value(rows, income_codes), state_regions)
    return rows.select(*profile.CLEAN_COLUMNS, *order)


def _raw_reason() -> Column:
    """Rejection reason that needs no parsing: a required raw column is null."""
    return (
        F.when(F.col("NU_INSCRICAO").isNull(), F.lit(MISSING_ID))
        .when(F.col("SG_UF_PROVA").isNull(), F.lit(MISSING_STATE))
        .when(F.col(profile.MATHS).isNull(), F.lit(MISSING_MATHS))
    )


def has_required() -> Column:
    """True for raw rows with every required column; a plain null check that reaches the scan."""
    return (
        F.col("NU_INSCRICAO").isNotNull()
        & F.col("SG_UF_PROVA").isNotNull()
        & F.col(profile.MATHS).isNotNull()
    )


def rejected_rows(
    raw: DataFrame,
    *,
    order: Sequence[str] = profile.LANDING_ORDER,
    raw_columns: Sequence[str] = (
        "ANO", "FILE_ID", "LANDED_AT", "NU_INSCRICAO", "NU_ANO", "SG_UF_PROVA", "NU_NOTA_MT",
    ),
) -> DataFrame:
    """Every raw row that cleaning removes, with ``REASON``, the first rule it fails.

    Rows missing a required raw column are listed straight from the scan.
    The rest are parsed once: their survivors come from the same
    validity-first aggregate as :func:`clean_records`, and joining them back
    on the key (null-safe) marks every valid copy but the survivor as a
    ``duplicate``. Exact copies of a survivor are told apart by a row id drawn
    at the scan, which is stable on recomputation because the scan's splits
    are.
    """
    raw_columns = list(raw_columns)
    plain = raw.where(~has_required()).select(*raw_columns, _raw_reason().alias("REASON"))
    tagged = raw.where(has_required()).withColumn("__row_id", F.monotonically_increasing_id())
    carried = [c for c in raw_columns if c not in ("ANO", "NU_INSCRICAO", "NU_ANO", profile.MATHS)]
    rows = parse_rows(
        tagged.withColumn("__raw_mt", F.col(profile.MATHS)),
        order=order,
        carry=carried + ["__raw_mt", "__row_id"],
    ).withColumn("__ok", F.col("REASON").isNull())
    key = list(profile.CANDIDATE_KEY)
    survivors = keep_survivors(
        rows, order=order, carry=["__raw_mt", "__row_id"], valid_flag="__ok"
    ).select(*[F.col(k).alias(f"__k_{k}") for k in key], F.col("__row_id").alias("__keep_id"))
    same_key = [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in key]
    judged = rows.join(survivors, same_key, "left")
    reason = F.coalesce(
        F.col("REASON"),
        F.when(F.col("__keep_id").isNull() | (F.col("__row_id") != F.col("__keep_id")), F.lit(DUPLICATE)),
    )
    cols = [F.col("__raw_mt").alias(c) if c == profile.MATHS else F.col(c) for c in raw_columns]
    listed = judged.select(*cols, reason.alias("REASON")).where(F.col("REASON").isNotNull())
    return plain.unionByName(listed)


def rejection_counts(
    raw: DataFrame, *, order: Sequence[str] = profile.LANDING_ORDER
) -> DataFrame:
    """Rows per (ANO, REASON): each rejection reason, plus ``kept`` for clean rows.

    Computed from aggregates only. Rows missing a required raw column are
    counted from the scan without parsing; the rest are parsed once and
    counted per key and reason, and duplicates are the valid rows of a year
    minus its keys, so no row-level join is needed.
    """
    plain = raw.where(~has_required()).groupBy("ANO", _raw_reason().alias("REASON")).agg(
        F.count(F.lit(1)).alias("ROWS")
    )
    rows = parse_rows(raw.where(has_required()), order=order)
    per_key = rows.groupBy(*profile.CANDIDATE_KEY, "REASON").agg(F.count(F.lit(1)).alias("n"))
    parsed = per_key.where(F.col("REASON").isNotNull()).groupBy("ANO", "REASON").agg(
        F.sum("n").alias("ROWS")
    )
    per_year = per_key.where(F.col("REASON").isNull()).groupBy("ANO").agg(
        F.count(F.lit(1)).alias("kept"), F.sum("n").alias("valid")
    )
    kept_dup = per_year.select(
        "ANO",
        F.inline(
            F.array(
                F.struct(F.lit(KEPT).alias("REASON"), F.col("kept").alias("ROWS")),
                F.struct(
                    F.lit(DUPLICATE).alias("REASON"),
                    (F.col("valid") - F.col("kept")).alias("ROWS"),
                ),
            )
        ),
    ).where(F.col("ROWS") > 0)
    out = plain.unionByName(parsed).groupBy("ANO", "REASON").agg(F.sum("ROWS").alias("ROWS"))
    return out.unionByName(kept_dup).select(
        F.col("ANO").cast("int"), F.col("REASON"), F.col("ROWS").cast("bigint")
    )
