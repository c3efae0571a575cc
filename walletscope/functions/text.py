"""Text normalisation as native column expressions (no Python per row)."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Translate table folding accented Latin letters to their base letter.

    Built from Unicode decomposition for the Latin-1 and Latin Extended-A/B
    blocks; free-standing combining marks are deleted (they sit past the end
    of the target string, which makes ``translate`` drop them).
    """
    src, dst = [], []
    for code in range(0xC0, 0x250):
        ch = chr(code)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn")
        if len(base) == 1 and base != ch and base.isascii():
            src.append(ch)
            dst.append(base)
    marks = [chr(c) for c in range(0x300, 0x370)]
    return "".join(src) + "".join(marks), "".join(dst)


ACCENT_FROM, ACCENT_TO = _accent_table()


def fold_accents(col: Column) -> Column:
    """Remove accents and diaeresis: Á to A, Ñ to N, Ü to U."""
    return F.translate(col, ACCENT_FROM, ACCENT_TO)


def worked_out_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once per row however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def normalize_name(col: Column) -> Column:
    """Upper-case, no accents, other characters to spaces, single spaces, empty to null."""
    folded = fold_accents(F.upper(col))
    spaced = F.regexp_replace(folded, "[^A-Z0-9]+", " ")
    trimmed = F.regexp_replace(spaced, "^ +| +$", "")
    return F.when(trimmed != "", trimmed)


def normalize_id(col: Column) -> Column:
    """Drop a trailing ``.0`` and every character other than digits and ``*``; empty to null."""
    no_decimal = F.regexp_replace(col, r"\.0$", "")
    kept = F.regexp_replace(no_decimal, r"[^0-9*]", "")
    return F.when(kept != "", kept)


def clean_amount(col: Column, decimal_separator: str = ".") -> Column:
    """Convert text amounts such as ``$ 1,234,500.50`` or ``COP 80.000`` to double.

    Currency words and symbols and white space are removed; the thousands
    separator is the one that is not ``decimal_separator``. Anything that still
    does not parse becomes null.
    """
    if decimal_separator not in (".", ","):
        raise ValueError("decimal_separator must be '.' or ','")
    thousands = "," if decimal_separator == "." else r"\."
    text = F.regexp_replace(F.upper(col), r"COP|USD|PESOS|\$|\s", "")
    text = F.regexp_replace(text, thousands, "")
    if decimal_separator == ",":
        text = F.regexp_replace(text, ",", ".")
    return text.try_cast("double")
