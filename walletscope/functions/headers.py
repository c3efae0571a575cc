"""Bind the columns of an extract to the roles that jobs ask for, whatever its headers are called."""

from __future__ import annotations

import re
import unicodedata

#: For each role, names that its column may have, the likeliest first.
ROLE_NAMES = {
    "nombre": ["nombre", "nom_persona", "razon_social", "titular"],
    "documento": ["documento", "identificacion", "cedula", "numero_id", "num_doc"],
    "fecha": ["fecha", "periodo", "mes", "timestamp"],
    "valor": ["valor", "monto", "importe", "total_transaccion"],
    "comercio": ["comercio", "merchant", "empresa", "entidad_autorizadora", "recaudador", "descripcion"],
    "contraparte": ["contraparte", "entidad", "originador", "receptor", "banco", "empresa"],
    "ibc": ["ibc", "ingreso_base", "base_cotizacion", "salario"],
}


def fold_header(header: str) -> str:
    """Lower case without accents, every run of other characters than letters and digits one underscore."""
    plain = "".join(c for c in unicodedata.normalize("NFD", header.lower()) if not unicodedata.combining(c))
    return "_".join(re.findall("[a-z0-9]+", plain))


def bind_roles(headers: list[str], names: dict[str, list[str]] | None = None, overrides: dict[str, str] | None = None
               ) -> dict[str, tuple[str | None, str]]:
    """For each role the header bound to it, and how: ``override``, ``exact``, ``part`` or ``none``.

    An override names a header, folded or not, and must exist. Otherwise the first known name that a folded header
    equals wins, then the first that one contains; of several such headers the leftmost.
    """
    folded = [(fold_header(h), h) for h in headers]
    found: dict[str, tuple[str | None, str]] = {}
    for role, known in (ROLE_NAMES if names is None else names).items():
        if role in (overrides or {}):
            asked = overrides[role]
            match = next((h for f, h in folded if asked in (f, h)), None)
            if match is None:
                raise KeyError(f"no column {asked!r} for the role {role!r}")
            found[role] = match, "override"
            continue
        exact = ((h, "exact") for name in known for f, h in folded if f == name)
        part = ((h, "part") for name in known for f, h in folded if name in f)
        found[role] = next(exact, None) or next(part, None) or (None, "none")
    return found
