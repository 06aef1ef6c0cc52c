import pytest

from microdata.operators import revisions
from microdata.plans import results
from microdata.plans.common import income_codes, raw_records, state_regions
from microdata.plans.sql import statement
from tests.oracle import compare, duck, shuffled_rows

RESULT_QUERIES = [
    "clean_yearly_records",
    "mean_by_state",
    "income_score_correlation",
    "mean_by_school_type",
    "regional_dispersion",
    "mean_by_income_band",
    "yearly_variation_profile",
    "clean_record_counts",
]


@pytest.mark.parametrize("name", RESULT_QUERIES)
def test_result_matches_sql(spark, mid_root, name):
    df = getattr(results, name)(spark, mid_root)
    compare(df, duck(mid_root), statement(name), rel=1e-9)


@pytest.mark.parametrize("name", ["clean_yearly_records", "mean_by_state", "income_score_correlation"])
def test_result_matches_sql_on_odd_rows(spark, odd_root, name):
    df = getattr(results, name)(spark, odd_root)
    compare(df, duck(odd_root), statement(name), rel=1e-9)


def test_one_pass_results_equal_single_tables(spark, odd_root):
    from microdata.operators import results as ops
    from microdata.plans.common import clean_rows, raw_records
    from tests.oracle import assert_same_rows, spark_rows

    clean = clean_rows(spark, odd_root)
    years = raw_records(spark, odd_root).select("ANO").distinct()
    agg = ops.results_aggregate(clean).persist()
    together = ops.split_results(agg, years)
    single = {
        "media_por_uf": ops.mean_by_state(clean),
        "correlacao_renda": ops.income_score_correlation(clean, years),
        "media_por_escola": ops.mean_by_school_type(clean),
        "desigualdade_regiao": ops.regional_dispersion(clean),
        "media_por_faixa_renda": ops.mean_by_income_band(clean),
    }
    for name, df in single.items():
        assert together[name].columns == df.columns
        assert_same_rows(spark_rows(together[name]), spark_rows(df), rel=1e-9)


@pytest.mark.parametrize("folder", ["mid_root", "odd_root"])
def test_revisions_match_each_month_computed_alone(spark, request, folder):
    root = request.getfixturevalue(folder)
    compare(results.result_revisions(spark, root), duck(root), statement("result_revisions"), rel=1e-9, key_cols=5)


def test_last_revision_is_the_result_of_today(spark, odd_root):
    from tests.oracle import assert_same_rows, spark_rows

    revised = results.result_revisions(spark, odd_root)
    last = revised.agg({"MES": "max"}).first()[0]
    states = revised.where((revised.MES == last) & (revised.RESULT == "media_por_uf"))
    assert_same_rows(
        spark_rows(states.select("ANO", "GRUPO", "VALOR")), spark_rows(results.mean_by_state(spark, odd_root))
    )


def test_revisions_of_an_empty_table_are_empty(spark, odd_root, tmp_path):
    for name in ("exam_records", "income_codes", "state_regions"):
        table = spark.read.parquet(f"{odd_root}/{name}.parquet")
        (table.limit(0) if name == "exam_records" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert results.result_revisions(spark, str(tmp_path)).count() == 0


def test_versions_shuffle_two_scores_of_valid_rows(spark, mid_root):
    raw, codes, states = raw_records(spark, mid_root), income_codes(spark, mid_root), state_regions(spark, mid_root)
    found = revisions.versions(raw, codes, states)
    met, _ = shuffled_rows(revisions.revised_results(found, revisions.landed_months(raw)))[-2:]
    assert met.count('"double"') == 2
    assert "isnotnull(NU_NOTA_MT" in found._jdf.queryExecution().executedPlan().toString()


def test_only_valid_later_copies_replace_a_version(spark, mid_root):
    # Made-up deliveries: month, registration number, state, maths score; the first lands twice.
    landed = [
        (1, "a", "SP", "500"), (1, "a", "SP", "500"), (2, "a", "SP", None), (3, "a", None, "600"), (4, "a", "SP", "1001"),
        (5, "a", "RJ", "700"), (1, None, "SP", "500"), (2, "b", "XX", "0"),
    ]
    made = spark.createDataFrame(landed, "month int, NU_INSCRICAO string, SG_UF_PROVA string, NU_NOTA_MT string")
    first = raw_records(spark, mid_root).limit(1).drop("NU_INSCRICAO", "SG_UF_PROVA", "NU_NOTA_MT", "LANDED_AT")
    raw = made.crossJoin(first).selectExpr("*", "make_timestamp(2024, month, 9, 0, 0, 0) AS LANDED_AT")
    found = revisions.versions(raw, income_codes(spark, mid_root), state_regions(spark, mid_root))
    got = {(r.NU_INSCRICAO, r.MES.month, r["__until"] and r["__until"].month, r.NU_NOTA_MT) for r in found.collect()}
    assert got == {("a", 1, 5, 500.0), ("a", 5, None, 700.0), ("b", 2, None, 0.0)} and found.count() == 3
