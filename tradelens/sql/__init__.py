"""Independent DuckDB SQL for queries whose result SQL can state.

Each ``<query>.sql`` file beside the model code computes the same result as
the Spark query of that name, over the source tables registered as views.
Tests compare the two. ``{name}`` in a file stands for the statement of that
other query, so a report's SQL need not repeat the mart it reads.
"""

from __future__ import annotations

import re
from importlib import resources
from pathlib import Path

_PACKAGES = ("tradelens.plans.retail", "tradelens.plans.erp", "tradelens.plans.quality",
             "tradelens.sources")


def oracle_statements() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        folder = Path(str(resources.files(pkg)))
        for f in sorted(folder.glob("*.sql")):
            out[f.stem] = f.read_text()
    return {name: re.sub(r"\{(\w+)\}", lambda m: f"({out[m[1]]}\n)", text) for name, text in out.items()}
