import math
import re


from microdata import profile
from microdata.functions import FLOAT_GRAMMAR, clear_sentinels, income_band, normalise_name, parse_score

# Texts seen in deliveries plus edge forms that a loose parser would accept.
SCORE_TEXTS = [
    "545.2", '"545,2"', " 612.3", "NaN", "nan", "99999", "-0,5", "1000.5", "1.000,0",
    "1e3", "abc", "", "  ", "5d", "5f", "Infinity", "inf", "-inf", "+infinity", "1_0",
    "0x10", "0x1p3", "+5", "\t7.5\t", "1,5e2", ".5", "5.", ".", "1e", "e5", "--1", "1 2",
    '""', '"1"', "0", "-12.0", "1000,0", "1E+2", "1e-2",
]


def grammar_parse(text):
    """The score rule written out in Python, for comparison."""
    if text is None:
        return None
    t = text.replace('"', "").replace(",", ".")
    if not re.match(FLOAT_GRAMMAR.replace("(?i:", "(?:"), t, flags=re.IGNORECASE):
        return None
    s = t.strip().lower()
    if s == "nan":
        return float("nan")
    if s in ("inf", "+inf", "infinity", "+infinity"):
        return float("inf")
    if s in ("-inf", "-infinity"):
        return float("-inf")
    return float(s)


def test_parse_score_follows_the_decimal_grammar(spark):
    df = spark.createDataFrame([(t,) for t in SCORE_TEXTS] + [(None,)], "t string")
    got = {r.t: r.v for r in df.select("t", parse_score("t").alias("v")).collect()}
    for t in SCORE_TEXTS + [None]:
        want = grammar_parse(t)
        v = got[t]
        if want is None:
            assert v is None, (t, v)
        elif math.isnan(want):
            assert math.isnan(v), t
        else:
            assert v == want, (t, v, want)


def test_clear_sentinels_only_whole_values(spark):
    vals = ["99999", ".", "", " ", "\t", "A", " B", "c", "999999", "..", None]
    df = spark.createDataFrame([(v,) for v in vals], "q string")
    got = [r.c for r in df.select(clear_sentinels("q").alias("c")).collect()]
    assert got == [None, None, None, None, None, "A", " B", "c", "999999", "..", None]


def test_income_band_edges_are_inclusive(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1000, 1001, 3000, 3001, 6000, 6001, 11500]], "v int")
    got = [r.b for r in df.select(income_band("v").alias("b")).collect()]
    labels = [b for _, b in profile.INCOME_BANDS]
    assert got == [labels[0], labels[0], labels[1], labels[1], labels[2], labels[2], labels[3], labels[3]]
    assert labels[1] == "1k–3k" and labels[0] == "Até 1k"


def test_normalise_name_trims_collapses_and_lowercases(spark):
    df = spark.createDataFrame([("  SÃO  Paulo ",), ("São Paulo",), ("ÉVORA\t",)], "n string")
    got = [r.n for r in df.select(normalise_name("n").alias("n")).collect()]
    assert got == ["são paulo", "são paulo", "évora"]
