"""Four further exploratory merchant taxonomies, each with its own normalisation and unknown label.

The main spend taxonomy lives in ``functions.taxonomy``. These four were used
for exploratory cuts of the payment extract and are kept so that those cuts
can be reproduced: the first category (in the order given) with a keyword
occurring in the normalised merchant name wins. Keyword lists are the
values the exploratory cuts used, stated as they were written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from walletscope.functions import text
from walletscope.functions.taxonomy import keyword_pattern

# Collection-channel taxonomy (8 categories, lower-case keywords, in this order).
COLLECTION = {
    "financiero": ["bancolom", "banco ", "banco d", "davivienda", "nu colombia", "falab", "caja social",
                   "occidente", "mundo mu", "adelante soluciones financi", "sistecre", "fintec",
                   "bancar tecnolog", "lulo", "solventa", "creditos rap", "financiamiento", "credifac",
                   "aval valor compar", "red multibanca", "compañia de credito", "tarjeta", "credito",
                   "cooperativa", "scotiabank", "bbva", "itau", "popular", "agrario"],
    "servicios_recurrentes": ["comunicacion celular", "telecomunicaciones", "une - epm", "partners telecom",
                              "acueducto", "alcantarillado", "gases del", "alcanos", "efigas",
                              "surtidora de gas", "empresas publicas", "empresas municipales", "wom",
                              "claro", "movistar", "tigo", "energia", "electrific", "aseo",
                              "gas natural", "codensa", "emcali"],
    "inversion": ["acciones y valo", "cartera colectiva", "fideicomiso", "fiduciaria",
                  "fondo de inversion", "comisionista", "valores"],
    "publico": ["secretaria", "superintendencia", "instituto colombiano", "fondo nacional", "dian",
                "alcaldia", "gobernacion", "notariado", "registraduria", "ministerio", "municipio"],
    "salud_proteccion": ["aportes", "colpro", "caja colombiana de subsidio", "caja de compensacion",
                         "eps ", "sura", "compensar", "colsubsidio", "medicina prepagada", "seguro"],
    "educacion": ["universidad", "colegio", "icetex", "educaci", "sena"],
    "entretenimiento": ["cine ", "cinemark", "cinepolis", "netflix", "spotify", "streaming", "teatro"],
    "pasarela": ["kushki", "mercadopago", "payu", "dlocal", "gou payments", "ebanx", "openpay",
                 "payments way", "portal zona pa", "payment", "pexto", "tumipa", "epayco",
                 "wompi", "placetopay"],
}

# Consumption taxonomy (9 categories, lower-case keywords, in this order).
CONSUMPTION = {
    "financiero": COLLECTION["financiero"],
    "servicios_recurrentes": COLLECTION["servicios_recurrentes"],
    "inversion": COLLECTION["inversion"],
    "publico": COLLECTION["publico"],
    "salud_proteccion": COLLECTION["salud_proteccion"],
    "educacion": ["universidad", "colegio", "icetex", "educaci", "sena", "icfes", "instituto"],
    "turismo": ["wingo", "latam", "aeronaut", "despegar", "hotel", "agencia de viajes", "aeroportu",
                "turismo", "viva ", "aerorepub", "aerocivil"],
    "entretenimiento": ["cine ", "cinemark", "cinepolis", "teatro"],
    "pasarela": COLLECTION["pasarela"],
}

# Spend-habit taxonomy (8 categories, upper-case keywords, in this order).
HABITS = {
    "entidades_publicas": ["DIAN", "IMPUEST", "ALCALDIA", "GOBERNACION", "SECRETARIA", "RUNT", "TRANSITO",
                           "CAMARA DE COMERCIO"],
    "entidades_financieras": ["BANCO", "DAVIVIENDA", "BANCOLOMBIA", "BBVA", "SCOTIABANK", "ITAU", "FINANCIERA",
                              "CREDITO", "COOPERATIVA"],
    "turismo": ["AVIANCA", "LATAM", "WINGO", "JETSMART", "AEROLINEA", "HOTEL", "HOSTAL", "BOOKING", "AIRBNB",
                "VIAJE", "TURISMO", "DESPEGAR", "EXPEDIA"],
    "suscripciones_digitales": ["NETFLIX", "SPOTIFY", "DISNEY", "HBO", "MAX", "PRIME", "YOUTUBE", "GOOGLE",
                                "APPLE", "MICROSOFT", "ADOBE", "CANVA", "OPENAI", "CHATGPT", "SOFTWARE",
                                "STREAMING"],
    "educacion": ["UNIVERSIDAD", "COLEGIO", "INSTITUTO", "ICETEX", "ACADEMIA", "CURSO", "EDUCACION", "MATRICULA"],
    "salud": ["CLINICA", "HOSPITAL", "DROGUERIA", "FARMACIA", "SALUD", "EPS", "IPS", "ODONTO", "LABORATORIO"],
    "servicios_publicos": ["ENERGIA", "ACUEDUCTO", "AGUA", "GAS", "EMCALI", "EPM", "ENEL", "INTERNET", "TELEFONIA"],
    "comercio_minorista": ["SUPERMERCADO", "EXITO", "JUMBO", "D1", "ARA", "ALKOSTO", "FALABELLA", "MERCADO",
                           "TIENDA"],
}

# Merchant-name overview taxonomy (10 categories, upper-case keywords, in this order).
OVERVIEW = {
    "Financiero / crédito": ["BANCO", "BANCOL", "DAVIVI", "NEQUI", "FONDO", "CREDI", "FINANC", "COOPERATIV",
                             "SEGURO", "SURA", "PORVENIR", "COLPENS", "PROTECC", "FIDUC", "BBVA", "TUYA",
                             "LEASING", "CAPITAL"],
    "Gobierno / impuestos": ["HACIENDA", "DIAN", "ALCALD", "GOBERNAC", "MINISTER", "SECRETAR", "DISTRITAL",
                             "MUNICIP", "TRANSITO", "RUNT", "ICFES", "SENA", "NOTARIA"],
    "Seguridad social": ["APORTES", "PILA", "SOI", "COMPENSAR", "COLSUBSIDIO", "CAFAM", "EPS", "ARL"],
    "Pasarela / agregador": ["PAYU", "PLACETOPAY", "PLACE TO PAY", "EPAYCO", "WOMPI", "MERCADO", "PAYVALIDA",
                             "KUSHKI", "ZONA", "GOU", "TUCOMPRA", "PAGOS"],
    "Telco / utilities": ["CLARO", "MOVISTAR", "TIGO", "WOM", "ETB", "EPM", "EMCALI", "CODENSA", "ENEL", "VANTI",
                          "GAS", "ACUEDUCTO", "AGUAS", "ENERGIA", "AIRE"],
    "Retail / e-commerce": ["EXITO", "OLIMPICA", "ALKOSTO", "KTRONIX", "FALABELLA", "HOMECENTER", "JUMBO",
                            "MAKRO", "PRICESMART", "AMAZON", "TEMU", "SHEIN", "LIBRE"],
    "Educación": ["UNIVERSIDAD", "COLEGIO", "ICETEX", "EDUCA", "ACADEM", "INSTITUT", "CORPORAC"],
    "Salud": ["CLINICA", "HOSPITAL", "FARMA", "DROGUER", "LABORATOR", "MEDIC", "SALUD"],
    "Viajes / transporte": ["AVIANCA", "LATAM", "WINGO", "SATENA", "EXPRESO", "BOLIVARIANO", "HOTEL",
                            "DESPEGAR", "BOOKING", "TRANSPORT", "VIAJES", "TURIS"],
    "Digital / streaming": ["NETFLIX", "SPOTIFY", "DISNEY", "HBO", "PRIME", "GOOGLE", "APPLE", "MICROSOFT",
                            "STEAM", "RAPPI", "UBER", "DIDI", "GAMES"],
}


def _first_match(normalised: Column, taxonomy: dict[str, list[str]], default: str) -> Column:
    expr = None
    for category, keywords in taxonomy.items():
        cond = normalised.rlike(keyword_pattern(keywords))
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(default)


def _lower_stripped(col: Column) -> Column:
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def collection_category(col: Column) -> Column:
    """Lower-case, trimmed; null or only asterisks -> ``no_identificado``; no keyword -> ``otro``."""
    n = _lower_stripped(col)
    masked = col.isNull() | (F.regexp_replace(F.regexp_replace(n, r"\*", ""), r"^\s+|\s+$", "") == "")
    return F.when(masked, "no_identificado").otherwise(_first_match(n, COLLECTION, "otro"))


def consumption_category(col: Column) -> Column:
    """As ``collection_category`` over the nine consumption categories."""
    n = _lower_stripped(col)
    masked = col.isNull() | (F.regexp_replace(F.regexp_replace(n, r"\*", ""), r"^\s+|\s+$", "") == "")
    return F.when(masked, "no_identificado").otherwise(_first_match(n, CONSUMPTION, "otro"))


def habits_category(col: Column) -> Column:
    """Names normalised (upper, unaccented, alphanumerics and single spaces); empty -> ``sin_informacion``."""
    n = text.normalize_name(col)
    return F.when(n.isNull(), "sin_informacion").otherwise(_first_match(n, HABITS, "otros"))


def overview_category(col: Column) -> Column:
    """Upper-case only; a null name reads as ``NONE``; no keyword -> ``Otros / no identificado``."""
    n = F.upper(F.coalesce(col, F.lit("None")))
    return _first_match(n, OVERVIEW, "Otros / no identificado")


VARIANTS = {"collection": collection_category, "consumption": consumption_category,
            "habits": habits_category, "overview": overview_category}
