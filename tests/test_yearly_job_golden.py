"""The file-to-results job on small delivery files written by the tests."""

import os
import tempfile

import pytest

from microdata.sinks.releases import read_clean
from microdata.yearly_job import read_results, run_yearly_job

HEADER = "NU_INSCRICAO;NU_ANO;SG_UF_PROVA;TP_ESCOLA;Q006;NU_NOTA_CN;NU_NOTA_CH;NU_NOTA_LC;NU_NOTA_MT"

# Five sample candidates per year (made up), one per state.
SAMPLES = {
    2020: [("SP", "3", "J", 545.2, 523.1, 567.8, 678.9), ("RJ", "2", "D", 456.7, 445.3, 467.2, 512.4),
           ("MG", "3", "L", 612.3, 598.7, 634.5, 745.6), ("BA", "2", "B", 423.4, 401.2, 445.6, 478.3),
           ("RS", "3", "M", 578.9, 567.1, 589.3, 687.2)],
    2021: [("SP", "2", "F", 498.7, 487.3, 512.4, 567.8), ("RJ", "3", "K", 634.5, 612.3, 645.7, 723.4),
           ("MG", "2", "C", 445.6, 434.2, 456.7, 501.2), ("BA", "2", "A", 389.1, 378.9, 401.2, 434.5),
           ("RS", "3", "N", 678.9, 645.7, 689.1, 756.7)],
    2023: [("SP", "3", "O", 712.4, 689.1, 734.5, 789.2), ("RJ", "2", "E", 467.8, 445.6, 489.3, 523.4),
           ("MG", "3", "P", 745.6, 723.4, 767.8, 834.5), ("BA", "2", "B", 401.2, 389.1, 423.4, 456.7),
           ("RS", "3", "L", 612.3, 598.7, 634.5, 687.9)],
}


def write_year(root, year, lines, header=HEADER, name=None, nested="DADOS"):
    folder = os.path.join(root, str(year), nested)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name or f"MICRODADOS_EXAME_{year}.csv")
    with open(path, "w", encoding="iso-8859-1", newline="") as f:
        f.write(header + "\n")
        for ln in lines:
            f.write(ln + "\n")


@pytest.fixture(scope="module")
def sample_run(spark):
    root = tempfile.mkdtemp(prefix="samples-")
    n = 0
    for year, rows in SAMPLES.items():
        lines = []
        for st, sch, q, cn, ch, lc, mt in rows:
            n += 1
            lines.append(f"{200000000000 + n};{year};{st};{sch};{q};{cn};{ch};{lc};{mt}")
        write_year(root, year, lines)
    out = tempfile.mkdtemp(prefix="samples-out-")
    run_yearly_job(spark, root, out, [2020, 2021, 2023])
    return out


def table(spark, out, name):
    return read_results(spark, out, name)


def test_sample_means_by_state(spark, sample_run):
    got = {(r.ANO, r.SG_UF_PROVA): r.MEDIA_GERAL_UF for r in table(spark, sample_run, "media_por_uf").collect()}
    assert len(got) == 15
    assert got[(2020, "SP")] == pytest.approx(578.75)
    assert got[(2021, "RS")] == pytest.approx(692.6)
    assert got[(2023, "MG")] == pytest.approx(767.825)


def test_sample_correlation_school_and_bands(spark, sample_run):
    corr = {r.ANO: r.CORR_Q006_MT for r in table(spark, sample_run, "correlacao_renda").collect()}
    assert corr[2020] == pytest.approx(0.954396, abs=1e-6)
    assert corr[2021] == pytest.approx(0.973977, abs=1e-6)
    assert corr[2023] == pytest.approx(0.999053, abs=1e-6)
    school = {(r.ANO, r.TP_ESCOLA): r.MEDIA_MT for r in table(spark, sample_run, "media_por_escola").collect()}
    assert school[(2020, "2")] == pytest.approx(495.35) and school[(2023, "3")] == pytest.approx(770.533333, abs=1e-6)
    bands = {(r.ANO, r.FAIXA_RENDA): r.MEDIA_MT for r in table(spark, sample_run, "media_por_faixa_renda").collect()}
    assert bands[(2020, "Até 1k")] == pytest.approx(478.3)
    assert bands[(2020, "3k–6k")] == pytest.approx(678.9)
    assert (2021, "3k–6k") not in bands
    assert bands[(2021, "Acima de 6k")] == pytest.approx(740.05)


def test_sample_regional_dispersion(spark, sample_run):
    got = {r.REGIAO: (r.MEDIA_MT, r.STD_MT, r.NUM_ESTUDANTES) for r in table(spark, sample_run, "desigualdade_regiao").collect()}
    assert set(got) == {"Nordeste", "Sudeste", "Sul"}
    assert got["Sudeste"][0] == pytest.approx(652.933333, abs=1e-6)
    assert got["Sudeste"][1] == pytest.approx(128.725085, abs=1e-6)
    assert got["Sudeste"][2] == 9
    assert got["Sul"][1] == pytest.approx(39.925305, abs=1e-6)


# Made-up dirty deliveries for year 2020: an extra NOTE column between used
# columns, decimal commas, quotes, out-of-range and unparseable scores,
# sentinels, an unmapped code, an unknown state, duplicates and twins.
DIRTY_HEADER = "NU_INSCRICAO;NU_ANO;SG_UF_PROVA;TP_ESCOLA;NOTE;Q006;NU_NOTA_CN;NU_NOTA_CH;NU_NOTA_LC;NU_NOTA_MT"
DIRTY = [
    '1;2020;SP;2;vírgula;C;"400,5";500,5;600.5;"700,5"',
    "2;2020;AM;2;lower bound;D;400;400;400;0",
    "3;2020;RS;3;upper bound;K;600;600;600;1000",
    "4;2020;SP;2;below range;A;500;500;500;-0,5",
    "5;2020;SP;2;above range;A;500;500;500;1000.5",
    "6;2020;SP;2;no math;A;500;500;500;",
    "7;2020;SP;2;thousands separator;A;500;500;500;1.000,0",
    "8;2020;SP;2;nan math;A;500;500;500;NaN",
    ";2020;SP;2;no id;A;500;500;500;500",
    "10;2020;;2;no state;A;500;500;500;500",
    "11;2020;BA;2;sentinel;99999;500;500;500;500",
    "12;2020;BA;2;dot;.;500;500;500;520",
    "13;2020;BA;2;blank; ;500;500;500;540",
    "14;2020;BA;3;unmapped code;Q;500;500;500;560",
    "15;2020;XX;;unknown state;G;500;500;500;500",
    "16;2020;GO;2;null side score;F;;500;500;500",
    "17;2020;DF;2;side score unchecked;J;99999;500;500;501",
    "18;2020;PR;3;exact duplicate;P;700;700;700;700",
    "18;2020;PR;3;exact duplicate;P;700;700;700;700",
    "18;2019;PR;3;other NU_ANO;P;800;800;800;800",
    "19;2020;MG;2;invalid twin;B;450;450;450;2000",
    "19;2020;MG;2;valid twin;B;450;450;450;450",
]


@pytest.fixture(scope="module")
def dirty_run(spark):
    root = tempfile.mkdtemp(prefix="dirty-")
    write_year(root, 2020, DIRTY, header=DIRTY_HEADER, nested="nested/DADOS")
    out = tempfile.mkdtemp(prefix="dirty-out-")
    run_yearly_job(spark, root, out, [2020])
    return out


def test_dirty_rows_clean_as_specified(spark, dirty_run):
    clean = read_clean(spark, dirty_run)
    rows = clean.collect()
    assert len(rows) == 13
    ids = sorted(r.NU_INSCRICAO for r in rows)
    assert ids == sorted(["1", "2", "3", "11", "12", "13", "14", "15", "16", "17", "18", "18", "19"])
    by_id = {}
    for r in rows:
        by_id.setdefault(r.NU_INSCRICAO, []).append(r)
    assert by_id["19"][0].NU_NOTA_MT == 450.0
    for i in ("11", "12", "13"):
        assert by_id[i][0].Q006 is None and by_id[i][0].Q006_VALOR == 0
    assert by_id["14"][0].Q006 == "Q" and by_id["14"][0].Q006_VALOR == 0
    assert by_id["15"][0].REGIAO == "Indefinido"
    assert by_id["1"][0].NU_NOTA_CN == 400.5 and by_id["1"][0].NU_NOTA_MT == 700.5


def test_dirty_rows_results(spark, dirty_run):
    uf = {r.SG_UF_PROVA: r.MEDIA_GERAL_UF for r in read_results(spark, dirty_run, "media_por_uf").collect()}
    want = {"AM": 300, "BA": 507.5, "DF": 25375, "GO": None, "MG": 450, "PR": 750, "RS": 700, "SP": 550.5, "XX": 500}
    assert set(uf) == set(want)
    for k, v in want.items():
        assert (uf[k] is None) if v is None else uf[k] == pytest.approx(v)
    school = {r.TP_ESCOLA: r.MEDIA_MT for r in read_results(spark, dirty_run, "media_por_escola").collect()}
    assert school[None] == pytest.approx(500) and school["2"] == pytest.approx(463.9375) and school["3"] == pytest.approx(765)
    region = {r.REGIAO: r.STD_MT for r in read_results(spark, dirty_run, "desigualdade_regiao").collect()}
    assert region["Indefinido"] is None


def test_degenerate_years_get_null_correlation(spark):
    root = tempfile.mkdtemp(prefix="degenerate-")
    # Made-up years: 2020 one row, 2021 constant income, 2022 constant score; 2023 has no rows.
    write_year(root, 2020, ["1;2020;SP;2;A;500;500;500;500"])
    write_year(root, 2021, ["1;2021;SP;2;A;500;500;500;500", "2;2021;SP;2;A;500;500;500;600"])
    write_year(root, 2022, ["1;2022;SP;2;A;500;500;500;500", "2;2022;SP;2;B;500;500;500;500"])
    write_year(root, 2023, [])
    out = tempfile.mkdtemp(prefix="degenerate-out-")
    run_yearly_job(spark, root, out, [2020, 2021, 2022, 2023])
    corr = {r.ANO: r.CORR_Q006_MT for r in read_results(spark, out, "correlacao_renda").collect()}
    assert corr == {2020: None, 2021: None, 2022: None, 2023: None}


def test_reordered_headers_and_case_rules(spark):
    root = tempfile.mkdtemp(prefix="reordered-")
    write_year(root, 2020, ["1;2020;SP;2;a;500;500;500;500"])
    reordered = "NU_NOTA_MT;Q006;TP_ESCOLA;SG_UF_PROVA;NU_ANO;NU_INSCRICAO;NU_NOTA_LC;NU_NOTA_CH;NU_NOTA_CN;EXTRA"
    write_year(root, 2021, ["600;C;3;sp;2021;2;510;520;530;x"], header=reordered)
    out = tempfile.mkdtemp(prefix="reordered-out-")
    run_yearly_job(spark, root, out, [2020, 2021])
    clean = {r.ANO: r for r in read_clean(spark, out).collect()}
    assert clean[2020].Q006_VALOR == 0 and clean[2020].Q006 == "a"
    assert clean[2021].REGIAO == "Indefinido" and clean[2021].NU_NOTA_MT == 600.0 and clean[2021].NU_NOTA_CN == 530.0


def test_rerun_gives_the_same_outputs(spark, sample_run):
    root = tempfile.mkdtemp(prefix="rerun-")
    for year, rows in SAMPLES.items():
        write_year(root, year, [f"{i};{year};{r[0]};{r[1]};{r[2]};{r[3]};{r[4]};{r[5]};{r[6]}" for i, r in enumerate(rows)])
    out = tempfile.mkdtemp(prefix="rerun-out-")
    run_yearly_job(spark, root, out, [2020, 2021, 2023])
    first = read_results(spark, out, "media_por_uf").collect()
    run_yearly_job(spark, root, out, [2020, 2021, 2023])
    second = read_results(spark, out, "media_por_uf").collect()
    assert sorted(first) == sorted(second)
    assert read_clean(spark, out).count() == 15
