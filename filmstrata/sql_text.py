"""Reference DuckDB SQL that defines each query's expected result independently of the Spark code.

Statements live in the ``sql`` folder of the query's package. A ``{{name}}`` placeholder includes
the statement of that name, so logic shared by several queries is defined once.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    """Load the SQL statement ``name`` and recursively expand its includes."""
    matches = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(matches) != 1:
        raise LookupError(f"expected one SQL file called {name}, found {len(matches)}")
    template = matches[0].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda include: load_sql(include[1]), template)
