"""Reference implementations of the queries in plain DuckDB SQL, ignoring scale and storage concerns.

The statements live in the `sql` folder next to each query's code, and the tests compare the two results. They expect
the input tables as views and the time zone set to UTC. Within a statement, `${name}` expands to the contents of
`name.sql`, and `${name(a, b)}` also substitutes the arguments for `$1` and `$2`.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:\(([^{}]*)\))?\}")


def expand_includes(sql: str) -> str:
    """Recursively expand all `${...}` includes in the SQL text."""
    return _INCLUDE_PATTERN.sub(
        lambda match: load_statement(
            match[1], *(match[2].split(", ") if match[2] else ())
        ),
        sql,
    )


def load_statement(name: str, *args: str) -> str:
    """Load the named SQL statement, substituting its arguments and expanding its includes."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    sql = "\n".join(
        line for line in path.read_text().splitlines() if not line.startswith("--")
    )
    return expand_includes(
        re.sub(r"\$(\d)", lambda match: args[int(match[1]) - 1], sql)
    )
