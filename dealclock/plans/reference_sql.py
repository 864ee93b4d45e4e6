"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``*.sql`` file beside this module is named after the table it computes
and reads the source tables as views under their own names.  A file may use
``{deal_facts}``, ``{feature_table}`` ... placeholders, filled with the SQL of
another file, so a derived query states its input in full.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(os.path.abspath(__file__))


def _raw() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(_DIR, f)) as fh:
                out[f[:-4]] = fh.read().strip().rstrip(";")
    return out


def reference_sql() -> dict[str, str]:
    raw = _raw()

    def expand(text: str, depth: int = 0) -> str:
        if depth > 5:
            raise ValueError("reference SQL placeholders nest too deep")
        return re.sub(r"\{(\w+)\}", lambda m: "(" + expand(raw[m.group(1)], depth + 1) + ")", text)

    return {name: expand(text) for name, text in raw.items()}
