"""Employment spells and pay against declared bases, on made-up workers."""

from __future__ import annotations

from walletscope.plans import employment

CONTRIBUTIONS = ("person_id string, employer_id string, period string, health_base long, relation string, employer_type string, "
                 "filing_type string")
TRANSFERS = "person_id string, originator_id string, period string, amount double, direction string, own_account string"


def work(person, employer, *months, base=100, relation="DEPENDIENTE"):
    return [(person, employer, f"2025-{m:02d}", base, relation, None, None) for m in months]


def test_spells_end_by_leaving_returning_or_moving(spark):
    rows = (work("a", " x ", 1, 2, 2, 3, 6) + work("a", "y", 8) + work("b", "x", 2, 3) + work("b", "y", 3, 4, 9)
            + work("c", "x", 13, 4) + work("d", None, 5) + work("e", "x", 5, relation="INDEPENDIENTE"))
    got = {tuple(r) for r in employment.spells(spark.createDataFrame(rows, CONTRIBUTIONS)).collect()}
    assert got == {
        ("a", "x", "2025-01", "2025-03", 3, "returned", 2), ("a", "x", "2025-06", "2025-06", 1, "moved", 1),
        ("a", "y", "2025-08", "2025-08", 1, "left", None), ("b", "x", "2025-02", "2025-03", 2, "moved", 0),
        ("b", "y", "2025-03", "2025-04", 2, "returned", 4), ("b", "y", "2025-09", "2025-09", 1, "open", None),
        ("c", "x", "2025-04", "2025-04", 1, "left", None)}
    assert employment.spells(spark.createDataFrame([], CONTRIBUTIONS)).count() == 0


def test_pay_is_compared_with_the_base_of_its_month(spark):
    contributions = spark.createDataFrame(work("a", "x", 1, 2) + work("a", "x", 3, base=None) + work("b", "y", 1), CONTRIBUTIONS)
    pay = lambda person, employer, month, amount, direction="RECIBIDO", own=None: (
        person, employer, f"2025-{month:02d}", amount, direction, own)
    transfers = [pay("a", "x", 1, 150.0), pay("a", " x", 1, 60.0), pay("a", "x", 2, 200.0), pay("a", "x", 3, 5.0), pay("c", "x", 1, 7.0, None),
                 pay("b", "y", 1, 9.0, "ENVIADO"), pay("b", "y", 1, 9.0, own="SI"), pay("b", "y", 1, None), pay("a", "stranger", 1, 9.0),
                 pay("a", None, 1, 9.0)]
    got = employment.pay_gap(contributions, spark.createDataFrame(transfers, TRANSFERS)).collect()
    assert [tuple(r) for r in got] == [("x", 2, 4, 2, 1, 422.0, 200)]
