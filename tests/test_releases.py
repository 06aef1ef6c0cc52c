"""Runs over delivery files in storage that the tests write: what comes into force, and what a failure leaves."""

import io
import os
import tempfile
import zipfile
from datetime import datetime

import pytest

from microdata import profile
from microdata.landing_job import take_in_deliveries
from microdata.operators.lookups import income_code_table, state_region_table
from microdata.sinks import releases
from microdata.sources import storage
from microdata.sources.csv_files import read_yearly_files
from microdata.yearly_job import run_yearly_job

HEADER = ";".join(profile.USED_COLUMNS)
TURNED = "NOTE;" + ";".join(reversed(profile.USED_COLUMNS))
LISTED = "DELIVERY_ID long, ANO int, SOURCE_PATH string, LANDED_AT timestamp"


def put(root, path, content, day=1):
    """Write a made-up delivery that landed on the given day."""
    place = os.path.join(root, path)
    os.makedirs(os.path.dirname(place), exist_ok=True)
    if path.endswith(".zip"):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, text in content.items():
                archive.writestr(name, text.encode("latin-1"))
        content = buffer.getvalue().decode("latin-1")
    with open(place, "wb") as out:
        out.write(content.encode("latin-1"))
    landed = datetime(2022, 3, day).timestamp()
    os.utime(place, (landed, landed))


def scores(df):
    return {(r.ANO, r.NU_INSCRICAO): r.NU_NOTA_MT for r in df.collect()}


def everything(spark, root):
    """All outputs in force, as comparable rows."""
    out = {"clean": sorted(map(str, releases.read_clean(spark, root).collect()))}
    out["csv"] = sorted(map(str, releases.read_clean_csv(spark, root).collect()))
    for name in profile.RESULT_TABLES:
        out[name] = sorted(map(str, releases.read_result(spark, root, name).collect()))
    return out


@pytest.fixture
def landing():
    root = tempfile.mkdtemp(prefix="landing ç%20+-")
    put(root, "2020/a/MICRODADOS_2020 1.csv", HEADER + "\r\n1;2020;SP;2;C;1;2;3;600,5\r\n\r\n2;2020;ÇÃ;2;C;1;2;3;500\r\n")
    put(root, "2020/b/MICRODADOS_2020_2.csv", TURNED + "\nx;700;3;2;1;C;2;BA;2020;3\nx;450;3;2;1;C;2;BA;2020;1", day=5)
    put(root, "2021/c.zip", {"x/MICRODADOS_EXAME_2021.csv": HEADER + "\n1;2021;SP;2;C;1;2;3;300\n", "x/ITENS_2021.csv": "a;b\n1;2"})
    put(root, "2021/d.zip", {"DICIONARIO.csv": "a;b\n1;2"})
    put(root, "2021/ITENS_2021.csv", "a;b\n1;2\n")
    return root


def test_files_of_a_year_keep_their_own_headers_and_the_latest_wins(spark, landing):
    rows = read_yearly_files(spark, landing, [2020, 2021])
    assert sorted((r.ANO, r.NU_INSCRICAO, r.SG_UF_PROVA, r.NU_NOTA_MT) for r in rows.collect()) == [
        (2020, "1", "BA", "450"), (2020, "1", "SP", "600,5"), (2020, "2", "ÇÃ", "500"), (2020, "3", "BA", "700"),
        (2021, "1", "SP", "300"),
    ]
    out = tempfile.mkdtemp(prefix="outputs-")
    done = run_yearly_job(spark, landing, out, [2020, 2021])
    assert done.clean_rows == {2020: 3, 2021: 1} and done.result_rows["media_por_uf"] == 3
    expected = {(2020, "1"): 450.0, (2020, "2"): 500.0, (2020, "3"): 700.0, (2021, "1"): 300.0}
    assert scores(releases.read_clean(spark, out)) == scores(releases.read_clean_csv(spark, out)) == expected


def test_large_files_are_read_in_splits(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    lines = [f"{i};2020;SP;2;C;1;2;3;{i % 1000}" for i in range(20_000)]
    put(root, "2020/MICRODADOS_2020.csv", "\n".join([HEADER, *lines]))
    put(root, "2020/all.zip", {"MICRODADOS_2020.csv": "\r\n".join([TURNED, *("x;" + ";".join(reversed(x.split(";"))) for x in lines)])})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = read_yearly_files(spark, root, [2020])
        assert rows.rdd.getNumPartitions() > 10
        assert rows.groupBy("NU_INSCRICAO", "NU_NOTA_MT").count().where("count = 2").count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_failed_rerun_leaves_the_old_outputs(spark, landing):
    out = tempfile.mkdtemp(prefix="outputs-")
    first = run_yearly_job(spark, landing, out, [2020, 2021])
    before = everything(spark, out)
    put(landing, "2021/broken/MICRODADOS_2021.csv", "NU_INSCRICAO;NU_ANO\n1;2021\n")
    with pytest.raises(Exception, match="broken/MICRODADOS_2021.csv lacks columns"):
        run_yearly_job(spark, landing, out, [2020, 2021])
    assert everything(spark, out) == before
    os.remove(os.path.join(landing, "2021/broken/MICRODADOS_2021.csv"))
    run_yearly_job(spark, landing, out, [2021])
    assert {k: v for k, v in everything(spark, out).items() if k in ("clean", "csv")} == {k: before[k] for k in ("clean", "csv")}
    assert releases.superseded(spark, out) == [] and os.path.exists(first.folder)
    run_yearly_job(spark, landing, out, [2020, 2021])
    assert len(releases.superseded(spark, out)) == 2 and everything(spark, out) == before


@pytest.mark.parametrize("step", ["write_years", "write_csv_years", "write_all_results"])
def test_a_run_stopped_at_any_step_changes_nothing(spark, landing, monkeypatch, step):
    out = tempfile.mkdtemp(prefix="outputs-")
    run_yearly_job(spark, landing, out, [2020, 2021])
    before = everything(spark, out)
    put(landing, "2020/late/MICRODADOS_2020.csv", HEADER + "\n1;2020;SP;2;C;1;2;3;1\n", day=20)
    place = releases if step == "write_all_results" else releases.sink
    real = getattr(place, step)

    def stopped(*args, **kwargs):
        real(*args, **kwargs)
        raise KeyboardInterrupt

    monkeypatch.setattr(place, step, stopped)
    with pytest.raises(KeyboardInterrupt):
        run_yearly_job(spark, landing, out, [2020, 2021])
    monkeypatch.undo()
    assert everything(spark, out) == before
    run_yearly_job(spark, landing, out, [2020, 2021])
    assert scores(releases.read_clean(spark, out))[2020, "1"] == 1.0


def test_a_year_without_data_files_fails(spark, landing):
    put(landing, "2022/d.zip", {"DICIONARIO.csv": "a;b\n1;2"})
    with pytest.raises(ValueError, match="no data file for the years \\[2022\\]"):
        read_yearly_files(spark, landing, [2020, 2022])


def listing(spark, landing, days):
    paths = ["2020/a/MICRODADOS_2020 1.csv", "2020/b/MICRODADOS_2020_2.csv", "2021/c.zip", "2021/d.zip", "2020/fix.csv"]
    rows = [(i, int(p[:4]), p, datetime(2022, 3, d)) for i, (p, d) in enumerate(zip(paths, days), 1) if d]
    return spark.createDataFrame(rows, LISTED)


def test_later_runs_take_in_only_what_is_new(spark, landing, monkeypatch):
    out, years = tempfile.mkdtemp(prefix="outputs-"), [2020, 2021, 2022]
    opened = []
    real = storage.data_files
    monkeypatch.setattr("microdata.landing_job.storage.data_files", lambda s, files, **k: opened.append(
        sorted(r.FILE_ID for r in files.collect())) or real(s, files, **k))
    first = take_in_deliveries(spark, landing, listing(spark, landing, [1, 0, 2, 2, 0]), out, years)
    assert first.clean_rows == {2020: 2, 2021: 1}
    assert [r.FILE_ID for r in spark.read.parquet(f"{first.folder}/archives_without_data").collect()] == [4]
    assert take_in_deliveries(spark, landing, listing(spark, landing, [1, 0, 2, 2, 0]), out, years) is None
    # The correction landed before the second file, which therefore keeps its score.
    put(landing, "2020/fix.csv", HEADER + "\n1;2020;SP;2;C;1;2;3;10\n2;2020;SP;2;C;1;2;3;\n2;2020;SP;2;Q;1;2;3;20\n")
    take_in_deliveries(spark, landing, listing(spark, landing, [1, 9, 2, 2, 0]), out, years)
    second = take_in_deliveries(spark, landing, listing(spark, landing, [1, 9, 2, 2, 8]), out, years)
    assert opened == [[1, 3, 4], [2], [5]] and second.clean_rows == {2020: 3}
    assert scores(releases.read_clean(spark, out)) == {(2020, "1"): 450.0, (2020, "2"): 20.0, (2020, "3"): 700.0, (2021, "1"): 300.0}
    at_once = tempfile.mkdtemp(prefix="outputs-")
    take_in_deliveries(spark, landing, listing(spark, landing, [1, 9, 2, 2, 8]), at_once, years, income_code_table(spark), state_region_table(spark))
    assert everything(spark, at_once) == everything(spark, out)


def test_a_listed_delivery_must_be_there(spark, landing):
    out = tempfile.mkdtemp(prefix="outputs-")
    with pytest.raises(Exception, match="delivery not found: 2020/fix.csv"):
        take_in_deliveries(spark, landing, listing(spark, landing, [1, 1, 1, 1, 1]), out, [2020])


def test_work_folders_in_a_session_without_a_checkpoint_folder(spark, monkeypatch):
    from microdata import session

    class Plain:
        """A local session that names no checkpoint folder, as far as the helper asks."""

        class conf:
            @staticmethod
            def get(name, default=None):
                return default

        class sparkContext:
            master, folder = "local[2]", None

            @classmethod
            def getCheckpointDir(cls):
                return cls.folder

            @classmethod
            def setCheckpointDir(cls, folder):
                cls.folder = folder

    first, second = session.work_folder(Plain, "a"), session.work_folder(Plain, "b")
    assert os.path.dirname(first) == os.path.dirname(second) == Plain.sparkContext.folder
