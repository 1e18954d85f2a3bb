"""Reference queries: independent DuckDB SQL implementations of the jobs.

Each package keeps its queries in its `sql` directory, and the tests compare them with the job output.
The queries read the extracts as views named after the tables, assume the default settings and omit
surrogate keys. A `{name}` placeholder in a query expands to the contents of `name.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    template = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda match: load_sql(match[1]), template)
