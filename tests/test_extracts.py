"""Headers bound to roles, and staged CSV files."""

from __future__ import annotations

import os

import pytest

from walletscope.functions import headers


def test_headers_are_folded():
    assert [headers.fold_header(h) for h in (" Número de  ID ", "VALOR ($)", "año__mes", "***", "")] == [
        "numero_de_id", "valor", "ano_mes", "", ""]


def test_roles_are_bound_by_override_name_and_part():
    names = {"a": ["fecha", "mes"], "b": ["valor"], "c": ["banco"], "d": ["documento"]}
    found = headers.bind_roles(["Mes", "Fecha de pago", "Valor total", "VALOR", "Núm ID"], names, {"d": "num_id"})
    assert found == {"a": ("Mes", "exact"), "b": ("VALOR", "exact"), "c": (None, "none"), "d": ("Núm ID", "override")}
    assert headers.bind_roles(["Pago mes", "x fecha", "fecha y"], {"a": ["fecha", "mes"]}) == {"a": ("x fecha", "part")}
    with pytest.raises(KeyError, match="gone"):
        headers.bind_roles(["a"], names, {"d": "gone"})
