"""Reference implementations of the queries, in plain DuckDB SQL over the model's tables.

Each statement is a `.sql` file next to the code it specifies, written for clarity rather than
scale. The tests compare their results. `${name}` in a statement includes another statement's text.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_INCLUDE = re.compile(r"\$\{(\w+)\}")


def has_sql(name: str) -> bool:
    return name in _FILES


def load_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding its includes."""
    return _INCLUDE.sub(
        lambda match: load_sql(match[1]), _FILES[name].read_text(encoding="utf-8")
    )
