import pytest

from microdata.plans import audits
from microdata.plans.sql import statement
from tests.oracle import compare, duck

CASES = [
    "score_text_parsing",
    "income_code_mapping",
    "state_region_mapping",
    "unmapped_state_codes",
    "year_mismatch_rows",
    "conflicting_duplicates",
    "answer_sheet_validity",
    "attendance_rates",
    "municipality_name_variants",
    "landing_lag_profile",
    "rejection_counts",
    "reissued_score_changes",
]


@pytest.mark.parametrize("name", CASES)
def test_audit_matches_sql(spark, mid_root, name):
    compare(getattr(audits, name)(spark, mid_root), duck(mid_root), statement(name), rel=1e-9)


@pytest.mark.parametrize("name", ["conflicting_duplicates", "rejection_counts", "unmapped_state_codes"])
def test_audit_matches_sql_on_odd_rows(spark, odd_root, name):
    compare(getattr(audits, name)(spark, odd_root), duck(odd_root), statement(name), rel=1e-9)


def test_approx_distinct_within_five_percent(spark, mid_root):
    got = {r.ANO: r.CANDIDATOS_APROX for r in audits.approx_distinct_candidates(spark, mid_root).collect()}
    exact = duck(mid_root).execute(
        "SELECT ANO, count(DISTINCT NU_INSCRICAO) FROM exam_records GROUP BY ANO"
    ).fetchall()
    assert set(got) == {a for a, _ in exact}
    for year, n in exact:
        assert abs(got[year] - n) <= 0.05 * n


def test_raw_column_profile_matches_brute_force(spark, odd_root):
    from microdata import profile

    got = {(r.ANO, r.COLUNA): (r.ROWS, r.NULOS, r.VAZIOS, r.DISTINTOS)
           for r in audits.raw_column_profile(spark, odd_root).collect()}
    pdf = duck(odd_root).execute("SELECT * FROM exam_records").df()
    assert len(got) == pdf["ANO"].nunique() * len(profile.RAW_TEXT_COLUMNS)
    for year, grp in pdf.groupby("ANO"):
        for c in profile.RAW_TEXT_COLUMNS:
            s = grp[c]
            nonnull = s.dropna()
            blanks = sum(1 for v in nonnull if v.strip() == "" or all(ch.isspace() for ch in v))
            assert got[(year, c)] == (len(s), int(s.isna().sum()), blanks, nonnull.nunique())


def test_quarantine_and_clean_rows_partition_the_raw_rows(spark, odd_root):
    from microdata.plans.common import clean_rows, raw_records

    q = audits.quarantine_rejected_rows(spark, odd_root)
    raw = raw_records(spark, odd_root)
    kept = clean_rows(spark, odd_root).count()
    assert q.count() + kept == raw.count()
    by_reason = dict(q.groupBy("REASON").count().collect())
    counts = {r.REASON: 0 for r in audits.rejection_counts(spark, odd_root).collect()}
    for r in audits.rejection_counts(spark, odd_root).collect():
        counts[r.REASON] += r.ROWS
    assert counts.pop("kept") == kept
    assert by_reason == counts
    # Raw values are copied unchanged: every quarantined row occurs in the raw table.
    cols = ["ANO", "FILE_ID", "LANDED_AT", "NU_INSCRICAO", "NU_ANO", "SG_UF_PROVA", "NU_NOTA_MT"]
    assert q.select(*cols).exceptAll(raw.select(*cols)).count() == 0


def test_code_drift_matches_plain_counting(spark, small_root):
    from collections import Counter

    from microdata.plans import audits

    raw = spark.read.parquet(f"{small_root}/exam_records.parquet").select("ANO", *audits.CODED_COLUMNS).collect()
    got = {(r.ANO, r.COLUNA): r for r in audits.code_drift_between_years(spark, small_root).collect()}
    size = Counter(r.ANO for r in raw)
    assert set(got) == {(y, c) for y in size if y - 1 in size for c in audits.CODED_COLUMNS}
    for (year, column), r in got.items():
        now, before = (Counter(x[column] for x in raw if x.ANO == y) for y in (year, year - 1))
        drift = sum(abs(now[v] / size[year] - before[v] / size[year - 1]) for v in now | before) / 2
        assert abs(r.DERIVA - drift) < 1e-9
        assert (r.NOVOS, r.SUMIDOS) == (len(set(now) - set(before) - {None}), len(set(before) - set(now) - {None}))
