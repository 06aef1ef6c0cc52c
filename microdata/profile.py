"""Constants of the exam microdata: columns, code lists, bounds and bands.

Every operator takes these as default arguments, so another exam with the
same shape can pass its own.
"""

from __future__ import annotations

# Raw text columns of a candidate row, in file order.
RAW_TEXT_COLUMNS = (
    "NU_INSCRICAO", "NU_ANO", "TP_FAIXA_ETARIA", "TP_SEXO", "TP_COR_RACA",
    "TP_ESCOLA", "CO_MUNICIPIO_PROVA", "NO_MUNICIPIO_PROVA", "SG_UF_PROVA",
    "TP_PRESENCA_MT", "CO_PROVA_MT", "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC",
    "NU_NOTA_MT", "NU_NOTA_REDACAO", "TX_RESPOSTAS_MT", "TX_GABARITO_MT",
    "Q001", "Q002", "Q006", "Q025",
)

# The nine columns the cleaning step reads from a delivery, by name.
USED_COLUMNS = (
    "NU_INSCRICAO", "NU_ANO", "SG_UF_PROVA", "TP_ESCOLA", "Q006",
    "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT",
)

SCORE_COLUMNS = ("NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT")
MATHS = "NU_NOTA_MT"

# Year of the delivery file; every result groups by it.
YEAR = "ANO"
# A candidate within one file year.
CANDIDATE_KEY = ("ANO", "NU_INSCRICAO", "NU_ANO")
# Landing order of a raw row: later landings and larger file ids win.
LANDING_ORDER = ("LANDED_AT", "FILE_ID")

# The clean yearly table, in output order.
CLEAN_COLUMNS = (
    "ANO", "NU_INSCRICAO", "NU_ANO", "SG_UF_PROVA", "TP_ESCOLA", "Q006",
    "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "Q006_VALOR",
    "REGIAO",
)
CLEAN_SCHEMA = (
    "ANO int, NU_INSCRICAO string, NU_ANO string, SG_UF_PROVA string, "
    "TP_ESCOLA string, Q006 string, NU_NOTA_CN double, NU_NOTA_CH double, "
    "NU_NOTA_LC double, NU_NOTA_MT double, Q006_VALOR int, REGIAO string"
)

# Whole-value income codes that mean "no answer"; blank text is one too.
INCOME_SENTINELS = ("99999", ".")
# Valid maths scores, both ends included.
MATHS_RANGE = (0.0, 1000.0)

# Monthly family income value of each income code, A (lowest) to P (highest).
INCOME_VALUES = {
    "A": 300, "B": 500, "C": 900, "D": 1300, "E": 1900, "F": 2500, "G": 3200,
    "H": 3900, "I": 4600, "J": 5400, "K": 6300, "L": 7200, "M": 8100,
    "N": 9100, "O": 10200, "P": 11500,
}
# Income value of a missing, sentinel or unmapped code.
DEFAULT_INCOME_VALUE = 0

# Region of each of the 27 state codes.
STATE_REGIONS = {
    "AC": "Norte", "AM": "Norte", "AP": "Norte", "PA": "Norte", "RO": "Norte",
    "RR": "Norte", "TO": "Norte",
    "AL": "Nordeste", "BA": "Nordeste", "CE": "Nordeste", "MA": "Nordeste",
    "PB": "Nordeste", "PE": "Nordeste", "PI": "Nordeste", "RN": "Nordeste",
    "SE": "Nordeste",
    "DF": "Centro-Oeste", "GO": "Centro-Oeste", "MT": "Centro-Oeste",
    "MS": "Centro-Oeste",
    "ES": "Sudeste", "MG": "Sudeste", "RJ": "Sudeste", "SP": "Sudeste",
    "PR": "Sul", "RS": "Sul", "SC": "Sul",
}
# Region of any other state text, null included.
UNKNOWN_REGION = "Indefinido"

# Income bands as (inclusive upper edge, label), first match wins; the last
# band has no edge. The dash is an en dash (U+2013).
INCOME_BANDS = (
    (1000, "Até 1k"),
    (3000, "1k–3k"),
    (6000, "3k–6k"),
    (None, "Acima de 6k"),
)
LOWEST_BAND = INCOME_BANDS[0][1]
HIGHEST_BAND = INCOME_BANDS[-1][1]

# School type codes.
PUBLIC_SCHOOL = "2"
PRIVATE_SCHOOL = "3"

# Internet at home: A no, B yes.
NO_INTERNET = "A"
HAS_INTERNET = "B"

# Maths answer strings: 45 marks, each an option, a blank or a double mark.
ANSWER_LENGTH = 45
ANSWER_MARKS = "ABCDE.*"

# File names of late correction deliveries start with this.
CORRECTION_PREFIX = "RETIFICACAO_"
# Data member of a zipped delivery: last path part matches this pattern.
DATA_MEMBER_PATTERN = r"MICRODADOS_EXAME_.*\.csv"

# The five result tables of the yearly job, by name.
RESULT_TABLES = (
    "media_por_uf",
    "correlacao_renda",
    "media_por_escola",
    "desigualdade_regiao",
    "media_por_faixa_renda",
)
