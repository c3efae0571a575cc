"""Column functions on small made-up values: amounts as text and the exploratory taxonomies."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from walletscope.functions import entities, taxonomies, taxonomy, text


def test_clean_amount_shapes(spark):
    rows = [("$ 1,234,500.50",), ("COP 80000",), ("1.234.500,50",), ("abc",), (None,), ("  42 ",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(text.clean_amount(F.col("t"))).collect()]
    assert got == [1234500.5, 80000.0, None, None, None, 42.0]
    comma = [r[0] for r in df.select(text.clean_amount(F.col("t"), ",")).collect()]
    assert comma[2] == 1234500.5


def test_exploratory_taxonomies(spark):
    names = [("BANCO DE BOGOTA****",), ("****",), (None,), ("netflix.com",), ("  Hotel Las Américas",), ("XYZ",)]
    df = spark.createDataFrame(names, "m string")
    cols = [fn(F.col("m")).alias(n) for n, fn in taxonomies.VARIANTS.items()]
    got = [tuple(r) for r in df.select(*cols).collect()]
    assert got == [
        ("financiero", "financiero", "entidades_financieras", "Financiero / crédito"),
        ("no_identificado", "no_identificado", "sin_informacion", "Otros / no identificado"),
        ("no_identificado", "no_identificado", "sin_informacion", "Otros / no identificado"),
        ("entretenimiento", "otro", "suscripciones_digitales", "Digital / streaming"),
        ("otro", "turismo", "turismo", "Viajes / transporte"),
        ("otro", "otro", "otros", "Otros / no identificado"),
    ]


def test_keyword_pattern_finds_what_plain_search_finds():
    keywords = ["BANCO", "BANCOL", "AV VILLAS", "ADDI", "SIMPLE S.A", "D1 ", "É+"]
    pattern = taxonomy.keyword_pattern(keywords)
    names = [*keywords, "EL BANCOLOMBIA", "BANC", "SIMPLE SXA", "XADDIX", "D1", "D1 X", "AV  VILLAS", "UN É+", "É", ""]
    assert [bool(re.search(pattern, n)) for n in names] == [any(k in n for k in keywords) for n in names]
    # a place that can't begin a keyword is passed by its first letter
    assert re.match(r"\(\?=\[.*?\]\)", pattern)


def test_target_entities_fold_each_name_once(spark):
    names = [("ALMACENES****",), ("Almacenes Éxito",), ("PORVENIR SA",), ("********",), ("TIENDA",), (None,)]
    df = spark.createDataFrame(names, "m string").select(entities.decode_target_entity(F.col("m")).alias("d"))
    assert [tuple(r["d"]) for r in df.collect()] == [
        ("No objetivo", None, "nula"), ("Grupo Éxito", "Retail", "alta"), ("Porvenir", "Pensiones", "media"),
        ("No objetivo", None, "nula"), ("No objetivo", None, "nula"), ("No objetivo", None, "nula")]
    # folding accents costs most of the work
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("translate(") == 1
