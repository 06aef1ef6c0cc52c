"""Whole delivery files: zipped or plain, with differing headers, and later corrections."""

import io
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from microdata import profile
from microdata.operators.cleaning import clean_records
from microdata.operators.lookups import income_code_table, state_region_table
from microdata.plans import ingest, jobs, results
from microdata.sources.deliveries import archives_without_data, delivery_rows, wanted_fields

SCHEMA = "DELIVERY_ID long, ANO int, SOURCE_PATH string, LANDED_AT timestamp, CONTENT binary"
HEADER = ";".join(profile.USED_COLUMNS)


def zipped(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name.replace("__", "/") + ".csv", text.encode("latin-1"))
    return out.getvalue()


def delivery(number, path, content, day=1):
    return number, 2020, path, datetime(2021, 3, day), content


def test_headers_zips_and_corrections(spark):
    # Made-up candidates.
    plain = HEADER + '\r\n1;2020;SP;2;C;"500,5";510;520;"600,0"\r\n\r\n2;2020;BA;3;J;400;410;420;300,5\r\n'
    turned = "EXTRA;" + ";".join(reversed(profile.USED_COLUMNS)) + "\nx;700;600;500;400;P;3;MG;2020;9\nx;1"
    fixed = HEADER + "\n1;2020;SP;2;C;500;510;520;550\n2;2020;BA;3;J;400;410;420;\n"
    files = spark.createDataFrame([
        delivery(1, "2020/a.csv", plain.encode("latin-1")),
        delivery(2, "2020/b.zip", zipped(x__DADOS__MICRODADOS_EXAME_2020=turned, ITENS_PROVA_2020="a;b\n1;2")),
        delivery(3, "2020/RETIFICACAO/c.csv", fixed.encode("latin-1"), day=9),
        delivery(4, "2020/d.zip", zipped(DICIONARIO="a;b\n1;2")),
    ], SCHEMA)
    rows = delivery_rows(files)
    assert sorted((r.FILE_ID, r.LINE_NO) for r in rows.collect()) == [(1, 2), (1, 4), (2, 2), (2, 3), (3, 2), (3, 3)]
    clean = clean_records(rows, income_code_table(spark), state_region_table(spark))
    # The correction lowers one score; the emptied score removes nothing.
    assert {r.NU_INSCRICAO: r.NU_NOTA_MT for r in clean.collect()} == {"1": 550.0, "2": 300.5, "9": 700.0}
    assert [r.DELIVERY_ID for r in archives_without_data(files).collect()] == [4]


def test_file_lacking_a_used_column_fails(spark):
    files = spark.createDataFrame([delivery(1, "a.csv", b"NU_INSCRICAO;NU_ANO\n1;2020\n")], SCHEMA)
    with pytest.raises(Exception, match="lacks columns"):
        delivery_rows(files).collect()


def test_job_results_follow_the_clean_deliveries(spark, small_root):
    got = {(r.RESULT, r.ANO, r.GRUPO, r.MEDIDA): r.VALOR for r in jobs.delivery_results_job(spark, small_root).collect()}
    clean = ingest.clean_deliveries(spark, small_root).toPandas()
    assert got["total_records", None, None, "ROWS"] == len(clean) > 0
    for (year, school), scores in clean.fillna({"TP_ESCOLA": "none"}).groupby(["ANO", "TP_ESCOLA"])["NU_NOTA_MT"]:
        value = got["media_por_escola", year, None if school == "none" else school, "MEDIA_MT"]
        assert value == pytest.approx(scores.mean())


def test_withdrawn_year_leaves_only_a_null_correlation(spark, small_root):
    rows = jobs.withdrawn_year_rerun(spark, small_root, year=2021).where("ANO = 2021").collect()
    assert [(r.RESULT, r.VALOR) for r in rows] == [("correlacao_renda", None)]


def test_stored_analyses_equal_those_from_raw_rows(spark, small_root):
    stored = jobs.clean_store_analyses(spark, small_root).where("RESULT = 'mean_by_income_band'").collect()
    raw = results.mean_by_income_band(spark, small_root).collect()
    assert {(r.ANO, r.GRUPO): r.VALOR for r in stored} == pytest.approx({(r.ANO, r.FAIXA_RENDA): r.MEDIA_MT for r in raw})


def test_a_line_is_split_once_however_often_cleaning_uses_its_fields(spark):
    lines = spark.createDataFrame([('a;"b";;d', [4, 2, 3, 9])], "line string, PLACES array<int>")
    assert wanted_fields(lines).first().wanted == ["d", "b", None, None]
    fields = [F.col("wanted")[i].alias(c) for i, c in enumerate(profile.USED_COLUMNS)]
    landed = F.lit(1).cast("long").alias("FILE_ID"), F.current_timestamp().alias("LANDED_AT")
    rows = wanted_fields(lines).select(F.lit(2020).alias("ANO"), *landed, *fields)
    clean = clean_records(rows, income_code_table(spark), state_region_table(spark))
    # One split for lines without quotes and one for lines with them.
    assert clean._jdf.queryExecution().optimizedPlan().toString().count("split(") == 2
