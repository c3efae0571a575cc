"""Decoding masked entity names: authorising banks, target entities, pension payers.

Masking replaces the last eight characters of a name with ``*``, so the
visible prefix plus eight gives the true length. All decoders are native
column expressions over small literal catalogues, evaluated per row.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from walletscope.functions.text import fold_accents, worked_out_once

MASK_LENGTH = 8

# Banks that can authorise a payment, as catalogue names.
BANK_CATALOGUE = [
    "BANCOLOMBIA", "BANCO DE BOGOTA", "BANCO DAVIVIENDA", "BANCO BBVA COLOMBIA",
    "BANCO CAJA SOCIAL", "BANCO POPULAR", "BANCO AGRARIO DE COLOMBIA", "BANCO DE OCCIDENTE",
    "BANCO AV VILLAS", "SCOTIABANK COLPATRIA", "BANCO GNB SUDAMERIS", "BANCO FALABELLA",
    "BANCO PICHINCHA", "BANCO ITAU", "BANCOOMEVA", "CITIBANK", "BANCO COOPERATIVO COOPCENTRAL",
    "BANCO FINANDINA", "BANCO MUNDO MUJER", "BANCO W", "BANCO SERFINANZA", "BANCAMIA",
    "BANCO SANTANDER", "LULO BANK", "NEQUI", "DAVIPLATA", "NU", "COLTEFINANCIERA", "RAPPIPAY",
]
# Display labels that differ from the catalogue name.
BANK_LABELS = {
    "BANCO DAVIVIENDA": "DAVIVIENDA",
    "BANCO BBVA COLOMBIA": "BBVA COLOMBIA",
    "BANCO COOPERATIVO COOPCENTRAL": "COOPCENTRAL",
}
# Visible prefixes decoded by fiat rather than by the catalogue.
BANK_OVERRIDES = {"BAN": ("BANCOLOMBIA", "media")}
UNKNOWN_BANK = ("DESCONOCIDO", "nula")

# Target entities in priority order, each with its known full names.
TARGET_ENTITIES: dict[str, list[str]] = {
    "Grupo Éxito": ["ALMACENES EXITO", "EXITO VIAJES"],
    "Cencosud Colombia": ["CENCOSUD", "JUMBO", "TIENDAS METRO"],
    "Colsubsidio": ["CAJA COLOMBIANA DE SUBSIDIO FAMILIAR COLSUBSIDIO"],
    "Compensar": ["CAJA DE COMPENSACION FAMILIAR COMPENSAR"],
    "Cafam": ["CAJA DE COMPENSACIÓN FAMILIAR CAFAM", "CAJA DE COMPENSACION FAMILIAR CAFAM"],
    "Bancolombia": ["BANCOLOMBIA"],
    "Davivienda": ["BANCO DAVIVIENDA"],
    "Colpensiones": ["ADMINISTRADORA COLOMBIANA DE PENSIONES COLPENSIONES"],
    "Porvenir": ["PORVENIR"],
}
# Group of each target entity.
TARGET_GROUPS: dict[str, str] = {
    "Grupo Éxito": "Retail", "Cencosud Colombia": "Retail",
    "Colsubsidio": "Caja de compensación", "Compensar": "Caja de compensación",
    "Cafam": "Caja de compensación",
    "Bancolombia": "Banca", "Davivienda": "Banca",
    "Colpensiones": "Pensiones", "Porvenir": "Pensiones",
}
NOT_TARGET = ("No objetivo", "nula")

# Pension payer classes in match order, with the keys a payer name starts with or contains.
PAYER_CLASSES: dict[str, list[str]] = {
    "Colpensiones": ["ADMINISTRADORA COLOMBIANA DE PENSIONES"],
    "Porvenir": ["PORV"],
    "Protección": ["FONDO DE PENSIONES OBLIGATORIAS PROTECCION", "PROTECCION"],
    "Colfondos": ["FONDO DE PENSIONES OBLIGATORIAS COLFONDOS", "COLFONDOS"],
    "Skandia": ["SKANDIA"],
    "Consorcio FOPEP": ["CONSORCIO FO"],
    "Aseguradora (renta vitalicia)": ["SEGUROS", "COMPANIA SEGUROS", "POSITIVA", "ASULADO",
                                      "MAPFRE", "AXA COLPATRIA", "LA EQUIDAD", "COLMENA",
                                      "BBVA SEGUROS"],
    "Fondo público / especial": ["FONDO DE PASIVO SOCIAL", "FONDO DE PREVISION", "FIDUPREV",
                                 "FIDECOMISOS PATRIMONIOS AUTONOMOS", "FIDUCIARIA"],
}
DEFAULT_PAYER = "Empleador / otro pagador"

# Pension regimes: keyword in the labour relation, then label, first match wins.
REGIMES = [
    ("PRIMA MEDIA", "Prima media (RPM)"),
    ("AHORRO INDIVIDUAL", "Ahorro individual (RAIS)"),
    ("RIESGOS PROFESIONALES", "Riesgos profesionales (ARL)"),
    ("POR EL EMPLEADOR", "Pensión a cargo del empleador"),
]
DEFAULT_REGIME = "No determinado"


def _fold(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")


def decode_bank(col: Column) -> Column:
    """Struct ``(entity, confidence)`` for a masked bank name.

    Null, empty or fully masked names are unknown; ``BAN`` is decoded by fiat;
    otherwise the catalogue names that start with the visible prefix decide:
    one label is a match (``alta`` from five characters on, else ``media``),
    none keeps the prefix as ``sin_catalogo``, several are ``AMBIGUO``.
    """
    t = F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))
    prefix = F.regexp_replace(F.regexp_replace(t, r"\*+$", ""), r"^\s+|\s+$", "")
    catalogue = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(BANK_LABELS.get(n, n)).alias("label"))
                          for n in BANK_CATALOGUE])
    labels = F.array_distinct(F.transform(F.filter(catalogue, lambda e: e["name"].startswith(prefix)),
                                          lambda e: e["label"]))
    n = F.size(labels)

    def pair(entity, confidence):
        return F.struct(entity.alias("entity"), confidence.alias("confidence"))

    unknown = pair(F.lit(UNKNOWN_BANK[0]), F.lit(UNKNOWN_BANK[1]))
    out = F.when(t.isNull() | (t == "") | t.startswith("*") | (prefix == ""), unknown)
    for key, (entity, confidence) in BANK_OVERRIDES.items():
        out = out.when(prefix == key, pair(F.lit(entity), F.lit(confidence)))
    return (out.when(n == 1, pair(labels[0], F.when(F.length(prefix) >= 5, "alta").otherwise("media")))
               .when(n == 0, pair(prefix, F.lit("sin_catalogo")))
               .otherwise(pair(F.lit("AMBIGUO"), F.lit("baja"))))


def decode_target_entity(col: Column) -> Column:
    """Struct ``(entity, entity_group, confidence)`` for a masked merchant name.

    Pass 1 (``alta``): the visible prefix starts a catalogue name whose length
    equals the true length. Pass 2 (``media``): the name starts with a
    catalogue name, or the visible prefix (at least ten characters) starts one.
    An earlier pass wins, then catalogue order.
    """
    names = [(entity, _fold(name.upper())) for entity, ns in TARGET_ENTITIES.items() for name in ns]
    # most names begin like no entity, which one test settles; a masked name shows all but the last letters
    shown = lambda name: len(name) - MASK_LENGTH if len(name) > MASK_LENGTH else len(name)
    beginnings = "|".join(sorted({re.escape(name[:min(3, shown(name))]) for _, name in names}))

    def pair(entity, confidence):
        return F.struct(F.lit(entity).alias("entity"),
                        F.lit(TARGET_GROUPS.get(entity)).cast("string").alias("entity_group"),
                        F.lit(confidence).alias("confidence"))

    def parts(text: Column) -> Column:
        visible = F.regexp_replace(text, r"\*+$", "")
        return F.struct(text.alias("text"), visible.alias("visible"))

    def match(name: Column) -> Column:
        text, visible = name["text"], name["visible"]
        true_len = F.when(text.endswith("*"), F.length(visible) + MASK_LENGTH).otherwise(F.length(text))
        out = F.when(text.isNull() | ~text.rlike(f"^(?:{beginnings})"), pair(*NOT_TARGET))
        for entity, full in names:
            out = out.when(F.lit(full).startswith(visible) & (true_len == len(full)), pair(entity, "alta"))
        for entity, full in names:
            loose = text.startswith(full) | (F.lit(full).startswith(visible) & (F.length(visible) >= 10))
            out = out.when(loose, pair(entity, "media"))
        return out.otherwise(pair(*NOT_TARGET))

    return worked_out_once(fold_accents(F.upper(col)), lambda text: worked_out_once(parts(text), match))


def payer_class(col: Column) -> Column:
    """Pension payer class: first class with a key the upper-cased name starts with or contains."""
    text = F.upper(col)
    out = None
    for label, keys in PAYER_CLASSES.items():
        cond = None
        for k in keys:
            hit = text.startswith(k) | text.contains(k)
            cond = hit if cond is None else cond | hit
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return F.coalesce(out.otherwise(DEFAULT_PAYER), F.lit(DEFAULT_PAYER))


def pension_regime(col: Column) -> Column:
    text = F.upper(col)
    out = None
    for key, label in REGIMES:
        cond = text.contains(key)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return F.coalesce(out.otherwise(DEFAULT_REGIME), F.lit(DEFAULT_REGIME))


def target_catalogue_rows() -> list[tuple[str, str]]:
    """(entity, group) for every target entity, in catalogue order."""
    return [(e, TARGET_GROUPS[e]) for e in TARGET_ENTITIES]
