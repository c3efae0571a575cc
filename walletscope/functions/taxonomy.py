"""Merchant spend taxonomy: ordered keyword categories and spend blocks.

A merchant's category is the first category, in the order below, with a
keyword that occurs anywhere in the upper-cased name. Keywords are matched
as written: no accent folding, and a trailing space is part of the keyword.
Short keywords therefore also match inside longer words; that is intended.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Merchant categories in match order, each with its keywords (values must stay
# exactly as they are: results are compared category by category).
MERCHANT_CATEGORIES: dict[str, list[str]] = {
    "Pasarelas / agregadores": ["PAYU", "KUSHKI", "EPAYCO", "PLACETOPAY", "PLACE TO PAY",
        "MERCADOPAGO", "MERCADO PAGO", "WOMPI", "PAYVALIDA", "PAGOSONLINE", "TU COMPRA",
        "PAYZEN", "PEXTO", "COBRE"],
    "Financiero / créditos": ["BANCO", "BANCOL", "DAVIVIEN", "NEQUI", "DAVIPLATA", "CREDITO",
        "CRÉDITO", "FINANC", "COOPERATIVA", "FONDO", "SUFI", "TARJETA", "LULO", "RAPPIPAY",
        "ADDI", "SISTECREDITO", "COLTEFINANCIERA", "JURISCOOP", "CONFIAR", "SCOTIA", "ITAU",
        "ITAÚ", "BBVA", "COLPATRIA", "AV VILLAS", "POPULAR", "PICHINCHA", "FALABELLA CMR",
        "SERFINANZA", "FINANDINA", "BANCAMIA", "MIBANCO"],
    "Apuestas y juegos": ["BETPLAY", "WPLAY", "RUSHBET", "LUCKIA", "CODERE", "STAKE", "BWIN",
        "APUESTA", "RIVALO", "YAJUEGO", "SPORTIUM", "MEGAPUESTA", "BETSSON", "ZAMBA", "GANA"],
    "Gobierno / impuestos": ["HACIENDA", "ALCALDIA", "ALCALDÍA", "GOBERNACION", "GOBERNACIÓN",
        "DIAN", "SECRETARIA", "SECRETARÍA", "MUNICIPIO", "TRANSITO", "TRÁNSITO", "RUNT",
        "REGISTRADURIA", "DISTRIT", "MINISTERIO", "FISCAL", "POLICIA", "IMPUESTO"],
    "Seguridad social / nómina": ["SOI", "APORTES EN LINEA", "APORTES EN LÍNEA", "ARUS",
        "MI PLANILLA", "COLPENSIONES", "PROTECCION", "PROTECCIÓN", "PORVENIR", "COMPENSAR",
        "COLFONDOS", "SIMPLE S.A", "ASOPAGOS", "ENLACE OPERATIVO"],
    "Telco / servicios públicos": ["CLARO", "MOVISTAR", "TIGO", "WOM ", "ETB", "EPM", "CODENSA",
        "ENEL", "VANTI", "GASES", "ACUEDUCTO", "AIRE", "AFINIA", "EMCALI", "CELSIA", "ESSA",
        "ELECTRIFICADORA", "ENERGIA", "ENERGÍA"],
    "Comercio electrónico / retail": ["MERCADOLIBRE", "MERCADO LIBRE", "AMAZON", "ALIEXPRESS",
        "FALABELLA", "EXITO", "ÉXITO", "OLIMPICA", "OLÍMPICA", "ALKOSTO", "KTRONIX", "TEMU",
        "SHEIN", "LINIO", "HOMECENTER", "JUMBO", "MAKRO", "PRICESMART", "D1 ", "ARA ", "SODIMAC"],
    "Streaming / digital": ["NETFLIX", "SPOTIFY", "DISNEY", "HBO", "PARAMOUNT", "APPLE", "GOOGLE",
        "MICROSOFT", "PLAYSTATION", "STEAM", "TWITCH", "PRIME", "CRUNCHYROLL"],
    "Educación": ["UNIVERSIDAD", "ICETEX", "COLEGIO", "ICFES", "SENA", "ACADEM", "EDUCA",
        "POLITECNICO", "POLITÉCNICO", "UNIMINUTO", "CORPORACION UNIV", "FUNDACION UNIV",
        "GIMNASIO", "LICEO"],
    "Viajes / transporte": ["AVIANCA", "LATAM", "VIVA", "WINGO", "SATENA", "BOOKING", "DESPEGAR",
        "AEROL", "HOTEL", "EXPRESO", "BOLIVARIANO", "TERMINAL", "UBER", "DIDI", "CABIFY",
        "REDBUS", "PULLMAN"],
    "Salud": ["EPS", "FARMAC", "DROGUERIA", "DROGUERÍA", "CLINICA", "CLÍNICA", "HOSPITAL",
        "SANITAS", "COLSANITAS", "MEDPLUS", "AUDIFARMA", "CRUZ VERDE", "COLSUBSIDIO", "SALUD",
        "LABORATORIO"],
    "Seguros": ["SEGURO", "ALLIANZ", "MAPFRE", "AXA", "BOLIVAR", "BOLÍVAR", "LIBERTY",
        "PREVISORA", "MUNDIAL", "SOAT", "HDI", "CHUBB", "SBS"],
}
UNCLASSIFIED = "Otros / no clasificado"
CATEGORIES = [*MERCHANT_CATEGORIES, UNCLASSIFIED]

FINANCIAL = "Financiero / créditos"
UTILITIES = "Telco / servicios públicos"
HEALTH = "Salud"
TRAVEL = "Viajes / transporte"
EDUCATION = "Educación"
GOVERNMENT = "Gobierno / impuestos"

# Spend blocks and the categories each one groups (the pensioner spend mix).
SPEND_BLOCKS: dict[str, list[str]] = {
    "deuda": ["Financiero / créditos"],
    "servicios": ["Telco / servicios públicos"],
    "salud": ["Salud", "Seguros"],
    "retail": ["Comercio electrónico / retail"],
    "ocio": ["Viajes / transporte", "Streaming / digital", "Apuestas y juegos"],
    "obligaciones": ["Gobierno / impuestos", "Educación", "Seguridad social / nómina"],
    "intermediado": ["Pasarelas / agregadores", "Otros / no clasificado"],
}
DEFAULT_BLOCK = "intermediado"
BLOCKS = list(SPEND_BLOCKS)
BLOCK_OF = {cat: block for block, cats in SPEND_BLOCKS.items() for cat in cats}


def _endings(words: list[str]) -> str:
    """A regular expression for any of ``words``, spelling out what they begin with alike only once."""
    if "" in words:   # a word ends here, so longer ones add nothing
        return ""
    by_letter: dict[str, list[str]] = {}
    for word in words:
        by_letter.setdefault(word[0], []).append(word[1:])
    return f"(?:{'|'.join(re.escape(letter) + _endings(rest) for letter, rest in by_letter.items())})"


def keyword_pattern(keywords: list[str]) -> str:
    """A regular expression that finds a text with any of ``keywords`` in it, literally and anywhere.

    Most places in a text can't begin a keyword. The check of the first letter passes them at little cost.
    """
    first = "".join(re.escape(letter) for letter in sorted({k[0] for k in keywords}))
    return f"(?=[{first}]){_endings(keywords)}"


def keyword_category(col: Column, taxonomy: dict[str, list[str]], default: str,
                     normalise=F.upper) -> Column:
    """First category whose keyword is a substring of ``normalise(col)``; else ``default``.

    One regular-expression test per category keeps the generated code small;
    evaluated per row inside whole-stage codegen, with no join and no
    broadcast catalogue, so the cost does not depend on the number of names.
    """
    text = normalise(col)
    expr = None
    for category, keywords in taxonomy.items():
        cond = text.rlike(keyword_pattern(keywords))
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return F.coalesce(expr.otherwise(default), F.lit(default))


def merchant_category(col: Column) -> Column:
    return keyword_category(col, MERCHANT_CATEGORIES, UNCLASSIFIED)


def spend_block(category: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in BLOCK_OF.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, category), F.lit(DEFAULT_BLOCK))


def _sql_quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def keyword_category_sql(expr: str, taxonomy: dict[str, list[str]] = MERCHANT_CATEGORIES,
                         default: str = UNCLASSIFIED) -> str:
    """The same rule as SQL text (DuckDB), for reference queries."""
    whens = []
    for category, keywords in taxonomy.items():
        cond = " OR ".join(f"contains(upper({expr}), {_sql_quote(k)})" for k in keywords)
        whens.append(f"WHEN {cond} THEN {_sql_quote(category)}")
    return f"(CASE WHEN {expr} IS NULL THEN {_sql_quote(default)} {' '.join(whens)} ELSE {_sql_quote(default)} END)"


def spend_block_sql(expr: str) -> str:
    whens = " ".join(f"WHEN {expr} = {_sql_quote(c)} THEN {_sql_quote(b)}" for c, b in BLOCK_OF.items())
    return f"(CASE {whens} ELSE {_sql_quote(DEFAULT_BLOCK)} END)"


def slug(category: str) -> str:
    """Column-safe name of a category, e.g. ``Viajes / transporte`` -> ``viajes_transporte``."""
    from walletscope.functions.text import ACCENT_FROM, ACCENT_TO
    folded = category.translate(str.maketrans(ACCENT_FROM[:len(ACCENT_TO)], ACCENT_TO))
    return re.sub(r"[^a-z0-9]+", "_", folded.lower()).strip("_")
