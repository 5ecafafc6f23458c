"""Normalisation of brand name variants."""

from __future__ import annotations

import re
from collections.abc import Sequence

from brandledger.functions.expressions import literal, matches


def normalize_brand(name: str, prefixes: Sequence[str]) -> str:
    """Return the first prefix that matches `name` case-insensitively, or `name` if none does."""
    branches = [
        f"WHEN {matches(name, '(?iu)^' + re.escape(prefix))} THEN {literal(prefix)}"
        for prefix in prefixes
    ]
    return f"CASE {' '.join(branches)} ELSE {name} END" if branches else name
