"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored in the ``sql`` folder of its query's package. They favour clarity over performance
(dense grids, offset self-joins, cross joins), providing an independent check of the Spark code.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_FOLDER = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``${other}`` include."""
    path = next(_PACKAGE_FOLDER.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL definition is named {name!r}")
    sql = path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{load_sql_definition(match[1])}", sql)
