"""Audits of the raw deliveries: parsing, code mapping, rejections, duplicates, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata import profile
from microdata.functions import clear_sentinels, income_band, parse_score
from microdata.operators import cleaning, profiling
from microdata.operators.comparisons import share_within
from microdata.operators.items import well_formed
from microdata.operators.lookups import add_income_value, add_region, is_known_state
from microdata.plans.common import income_codes, raw_records, state_regions
from microdata.session import read_table, work_folder
from microdata.sources.landing import is_correction


def _trim_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def score_text_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct score text of the four subjects, how it parses, and how often it occurs.

    Texts are counted first (map-side combined) and parsed once per distinct text.
    """
    raw = raw_records(spark, root)
    texts = raw.select(F.explode(F.array(*[F.col(c) for c in profile.SCORE_COLUMNS])).alias("RAW_TEXT"))
    counts = texts.where(F.col("RAW_TEXT").isNotNull()).groupBy("RAW_TEXT").agg(
        F.count(F.lit(1)).alias("ROWS")
    )
    return counts.select("RAW_TEXT", parse_score("RAW_TEXT").alias("VALUE"), "ROWS")


def income_code_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw income code: cleaned code, value, band and frequency."""
    counts = raw_records(spark, root).groupBy("Q006").agg(F.count(F.lit(1)).alias("ROWS"))
    out = counts.withColumn("Q006_LIMPO", clear_sentinels("Q006"))
    out = add_income_value(out, income_codes(spark, root), code="Q006_LIMPO")
    return out.select(
        "Q006", "Q006_LIMPO", "Q006_VALOR", income_band("Q006_VALOR").alias("FAIXA_RENDA"), "ROWS"
    )


def state_region_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw state text: its region by exact text, and its frequency."""
    counts = raw_records(spark, root).groupBy("SG_UF_PROVA").agg(F.count(F.lit(1)).alias("ROWS"))
    return add_region(counts, state_regions(spark, root)).select("SG_UF_PROVA", "REGIAO", "ROWS")


def unmapped_state_codes(spark: SparkSession, root: str) -> DataFrame:
    """Per file year, raw state texts that are not state codes, and whether trim+upper fixes them."""
    counts = raw_records(spark, root).groupBy("ANO", "SG_UF_PROVA").agg(
        F.count(F.lit(1)).alias("ROWS")
    )
    states = state_regions(spark, root)
    flagged = is_known_state(counts, states, out="__exact")
    flagged = flagged.withColumn("__fixed", F.upper(_trim_ws(F.col("SG_UF_PROVA"))))
    flagged = is_known_state(flagged, states, state="__fixed", out="FIXABLE")
    return flagged.where(~F.col("__exact")).select("ANO", "SG_UF_PROVA", "ROWS", "FIXABLE")


def year_mismatch_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose stated exam year is null or differs from the file year, per pair.

    ``LATE_ROWS`` counts those landed on or after 1 August of the year after ANO (UTC).
    """
    raw = raw_records(spark, root)
    year_text = F.lpad(F.col("ANO").cast("string"), 4, "0")
    mism = raw.where(F.col("NU_ANO").isNull() | (F.col("NU_ANO") != year_text))
    cutoff = F.make_timestamp(
        F.col("ANO") + 1, F.lit(8), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    return mism.groupBy("ANO", "NU_ANO").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count(F.when(F.col("LANDED_AT") >= cutoff, 1)).alias("LATE_ROWS"),
    )


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Candidate keys delivered more than once with different content.

    Versions are distinct combinations of the seven compared texts, counted
    by grouping on key plus texts first, then on the key.
    """
    texts = [*profile.SCORE_COLUMNS, "SG_UF_PROVA", "TP_ESCOLA", "Q006"]
    raw = raw_records(spark, root).where(F.col("NU_INSCRICAO").isNotNull())
    versions = raw.groupBy(*profile.CANDIDATE_KEY, *texts).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("LANDED_AT").alias("__first"),
        F.max("LANDED_AT").alias("__last"),
    )
    out = versions.groupBy(*profile.CANDIDATE_KEY).agg(
        F.sum("__n").alias("ROWS"),
        F.count(F.lit(1)).alias("VERSIONS"),
        F.min("__first").alias("FIRST_LANDED"),
        F.max("__last").alias("LAST_LANDED"),
    )
    return out.where(F.col("VERSIONS") > 1)


def raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per file year and raw text column: rows, nulls, blanks and distinct values."""
    return profiling.column_profile(raw_records(spark, root), ["ANO"], profile.RAW_TEXT_COLUMNS)


def answer_sheet_validity(spark: SparkSession, root: str) -> DataFrame:
    """Per file year: maths answer strings missing, well formed or malformed."""
    ans = F.col("TX_RESPOSTAS_MT")
    state = (
        F.when(ans.isNull(), F.lit("ausente"))
        .when(well_formed(ans), F.lit("valida"))
        .otherwise(F.lit("invalida"))
    )
    return raw_records(spark, root).groupBy("ANO", state.alias("ESTADO")).agg(
        F.count(F.lit(1)).alias("ROWS")
    )


def attendance_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct candidates and share of the year per maths-day attendance code."""
    per_code = profiling.distinct_with_counts(
        raw_records(spark, root), ["ANO", "TP_PRESENCA_MT"], "NU_INSCRICAO"
    ).withColumnRenamed("DISTINCT", "CANDIDATOS")
    return share_within(per_code, ["ANO"], "ROWS", "SHARE").select(
        "ANO", "TP_PRESENCA_MT", "ROWS", "CANDIDATOS", "SHARE"
    )


def approx_distinct_candidates(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct registration numbers per file year (HyperLogLog++ sketch)."""
    return raw_records(spark, root).groupBy("ANO").agg(
        F.approx_count_distinct("NU_INSCRICAO", rsd).alias("CANDIDATOS_APROX")
    )


def municipality_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Municipality codes spelled in several ways, and the spellings left after normalising."""
    return profiling.name_variants(
        raw_records(spark, root), "CO_MUNICIPIO_PROVA", "NO_MUNICIPIO_PROVA"
    ).select("CO_MUNICIPIO_PROVA", "NOMES", "NOMES_NORMALIZADOS", "ROWS")


def _landed_files(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "landed_files")
    return files.withColumn("IS_CORRECTION", is_correction("SOURCE_PATH"))


def landing_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per exam year: files landed, first and last landing, raw rows and rows in correction files.

    Raw rows are counted per (year, file) first, so only that small table
    meets the landing log.
    """
    files = _landed_files(spark, root)
    per_file = raw_records(spark, root).groupBy("ANO", "FILE_ID").agg(F.count(F.lit(1)).alias("__n"))
    tagged = per_file.join(
        files.select("FILE_ID", "IS_CORRECTION"), "FILE_ID", "left"
    )
    rows = tagged.groupBy("ANO").agg(
        F.sum("__n").alias("ROWS"),
        F.sum(F.when(F.col("IS_CORRECTION"), F.col("__n")).otherwise(0)).alias("LATE_ROWS"),
    )
    landed = files.groupBy("ANO").agg(
        F.count(F.lit(1)).alias("FILES"),
        F.min("LANDED_AT").alias("FIRST_LANDED"),
        F.max("LANDED_AT").alias("LAST_LANDED"),
    )
    return landed.join(rows, "ANO", "left").select(
        "ANO", "FILES", "FIRST_LANDED", "LAST_LANDED",
        F.coalesce("ROWS", F.lit(0)).cast("bigint").alias("ROWS"),
        F.coalesce("LATE_ROWS", F.lit(0)).cast("bigint").alias("LATE_ROWS"),
    )


def split_by_correction(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Raw rows of late correction files and of all other files."""
    files = _landed_files(spark, root).select("FILE_ID", "IS_CORRECTION")
    tagged = raw_records(spark, root).join(files, "FILE_ID", "left")
    corr = F.coalesce(F.col("IS_CORRECTION"), F.lit(False))
    return tagged.where(corr).drop("IS_CORRECTION"), tagged.where(~corr).drop("IS_CORRECTION")


def reissued_score_changes(spark: SparkSession, root: str) -> DataFrame:
    """Maths score kept before and after a late correction, per re-issued candidate."""
    corrections, originals = split_by_correction(spark, root)
    codes, states = income_codes(spark, root), state_regions(spark, root)
    before = cleaning.clean_records(originals, codes, states).select(
        *profile.CANDIDATE_KEY, F.col(profile.MATHS).alias("MT_ORIGINAL")
    )
    after = cleaning.clean_records(corrections, codes, states).select(
        *profile.CANDIDATE_KEY, F.col(profile.MATHS).alias("MT_CORRIGIDA")
    )
    both = _join_null_safe(before, after, profile.CANDIDATE_KEY)
    return both.select(
        *profile.CANDIDATE_KEY, "MT_ORIGINAL", "MT_CORRIGIDA",
        (F.col("MT_CORRIGIDA") - F.col("MT_ORIGINAL")).alias("DELTA"),
    )


def _join_null_safe(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Inner join on ``keys`` where null equals null, keeping one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    return left.join(r, cond).drop(*[f"__r_{k}" for k in keys])


def rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per file year: raw rows kept, and raw rows rejected for each reason."""
    return cleaning.rejection_counts(raw_records(spark, root))


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row cleaning removes, with its reason, written to a quarantine table.

    The table is written as Parquet under the session's checkpoint folder
    and returned read back, so reviewers query stored rows rather than a
    recomputed plan.
    """
    rejected = cleaning.rejected_rows(raw_records(spark, root))
    folder = work_folder(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


CODED_COLUMNS = (
    "TP_FAIXA_ETARIA", "TP_SEXO", "TP_COR_RACA", "TP_ESCOLA", "SG_UF_PROVA", "TP_PRESENCA_MT",
    "Q001", "Q002", "Q006", "Q025",
)


def code_drift_between_years(spark: SparkSession, root: str) -> DataFrame:
    """Shift of every coded column's values from the previous file year, to catch changed codes."""
    return profiling.code_drift(raw_records(spark, root), CODED_COLUMNS)
