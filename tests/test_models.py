from pyspark.sql import functions as F

from microdata import profile
from microdata.operators import models as ops
from microdata.plans import models
from microdata.plans.common import clean_rows


def test_score_model_beats_the_mean_on_held_out_rows(spark, mid_root):
    acc = models.maths_score_model(spark, mid_root).collect()
    counts = dict(clean_rows(spark, mid_root).groupBy("ANO").count().collect())
    assert {r.ANO for r in acc} == set(counts)
    for r in acc:
        assert r.N_TREINO + r.N_TESTE == counts[r.ANO]
        assert r.N_TESTE > 0.1 * counts[r.ANO]
        assert r.RMSE < r.RMSE_BASE
        assert 0 < r.R2 < 1


def test_held_out_split_is_stable(spark, mid_root):
    clean = clean_rows(spark, mid_root).select(*profile.CANDIDATE_KEY)
    a = clean.where(ops.held_out(profile.CANDIDATE_KEY)).collect()
    b = clean.repartition(3).where(ops.held_out(profile.CANDIDATE_KEY)).collect()
    assert sorted(a) == sorted(b)


def test_state_clusters_cover_known_states(spark, mid_root):
    out = models.state_score_clusters(spark, mid_root, k=4)
    rows = out.collect()
    known = {r.SG_UF for r in spark.read.parquet(f"{mid_root}/state_regions.parquet").collect()}
    present = {r.SG_UF_PROVA for r in clean_rows(spark, mid_root).select("SG_UF_PROVA").distinct().collect()}
    assert {r.SG_UF_PROVA for r in rows} == known & present
    assert all(0 <= r.CLUSTER < 4 for r in rows)
    again = {r.SG_UF_PROVA: r.CLUSTER for r in models.state_score_clusters(spark, mid_root, k=4).collect()}
    assert again == {r.SG_UF_PROVA: r.CLUSTER for r in rows}


def test_clusters_separate_distinct_profiles(spark):
    # Made-up profiles: three high-scoring and three low-scoring states, one missing value.
    rows = [("H1", 700.0, 710.0), ("H2", 705.0, None), ("H3", 698.0, 702.0),
            ("L1", 400.0, 410.0), ("L2", 395.0, 405.0), ("L3", 402.0, float("nan"))]
    df = spark.createDataFrame(rows, "S string, a double, b double")
    got = {r.S: r.CLUSTER for r in ops.cluster_profiles(df, "S", ["a", "b"], k=2).collect()}
    assert got["H1"] == got["H2"] == got["H3"]
    assert got["L1"] == got["L2"] == got["L3"]
    assert got["H1"] != got["L1"]


def test_imputation_fills_only_missing_or_unmapped_codes(spark, mid_root):
    out = models.income_code_imputation(spark, mid_root)
    codes = {r.Q006 for r in spark.read.parquet(f"{mid_root}/income_codes.parquet").collect()}
    rows = out.collect()
    assert len(rows) == clean_rows(spark, mid_root).count()
    for r in rows:
        if r.Q006 in codes:
            assert not r.IMPUTADO and r.Q006_IMPUTADO == r.Q006 and r.Q006_VALOR_IMPUTADO == r.Q006_VALOR
        else:
            assert r.IMPUTADO and r.Q006_IMPUTADO in codes and r.Q006_VALOR_IMPUTADO > 0


def test_imputation_model_beats_the_code_frequencies_on_held_out_rows(spark, mid_root):
    """Held-out log-loss of the code model is below that of the training code frequencies."""
    import math

    clean = clean_rows(spark, mid_root, carry=["Q001", "Q002", "Q025", "TP_SEXO", "TP_COR_RACA"])
    codes = [r.Q006 for r in spark.read.parquet(f"{mid_root}/income_codes.parquet").collect()]
    known = clean.where(F.col("Q006").isin(codes))
    test = ops.held_out(profile.CANDIDATE_KEY)
    train, held = known.where(~test), known.where(test)
    model = ops.fit_code_classifier(train, models.INCOME_FEATURES, "Q006")
    model_loss = ops.code_log_loss(model, held, models.INCOME_FEATURES, "Q006")
    n = train.count()
    freq = {r.Q006: r["count"] / n for r in train.groupBy("Q006").count().collect()}
    held_counts = held.groupBy("Q006").count().collect()
    m = sum(r["count"] for r in held_counts)
    prior_loss = -sum(r["count"] * math.log(freq[r.Q006]) for r in held_counts) / m
    assert model_loss < prior_loss


def test_imputed_correlation_matches_direct_computation(spark, mid_root):
    import math

    from microdata.plans import results

    got = {r.ANO: r for r in models.income_score_correlation_imputed(spark, mid_root).collect()}
    zero = {r.ANO: r.CORR_Q006_MT for r in results.income_score_correlation(spark, mid_root).collect()}
    assert set(got) == set(zero)
    filled = models.income_code_imputation(spark, mid_root).toPandas()
    for year, r in got.items():
        assert r.CORR_ZERO == zero[year] or math.isclose(r.CORR_ZERO, zero[year], rel_tol=1e-9)
        grp = filled[filled["ANO"] == year]
        assert r.N == len(grp) and r.N_IMPUTADOS == int(grp["IMPUTADO"].sum())
        want = grp["Q006_VALOR_IMPUTADO"].astype(float).corr(grp["NU_NOTA_MT"])
        assert math.isclose(r.CORR_IMPUTADA, want, rel_tol=1e-6)


def test_equal_rows_enter_the_code_fit_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(ops, "materialize", lambda _, df, name: stored.append(df.cache()) or df)
    # Made-up answers: two of three rows with "x" have code A.
    rows = spark.range(600).selectExpr("IF(id % 2 = 0, 'x', 'y') AS Q001", "IF(id % 2 = 0 AND id % 3 > 0, 'A', 'B') AS Q006")
    model = ops.fit_code_classifier(rows, ["Q001"], "Q006", reg=0.001)
    assert sorted(r["__weight"] for r in stored[0].collect()) == [100, 200, 300]
    codes = {(r.Q001, r.code) for r in ops.predict_codes(model, rows, ["Q001"], "code").collect()}
    assert codes == {("x", "A"), ("y", "B")}


def test_codes_are_predicted_for_unknown_ones_only(spark, small_root, monkeypatch):
    asked, predict = [], ops.predict_codes
    monkeypatch.setattr(ops, "predict_codes", lambda model, df, *a: asked.append(df) or predict(model, df, *a))
    filled = models.income_code_imputation(spark, small_root)
    assert 0 < asked[0].count() == filled.where("IMPUTADO").count() < filled.count()
