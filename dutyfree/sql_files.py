"""Load the reference SQL (DuckDB dialect) that the tests compare the queries against.

Each statement is stored in the `sql` folder of its query's package. `${name}` references another statement.
"""

import re
from pathlib import Path

_STATEMENTS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _STATEMENTS


def load_sql(name: str) -> str:
    """Load the named statement, recursively expanding each `${name}` placeholder into a subquery."""
    statement = _STATEMENTS[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", statement)
