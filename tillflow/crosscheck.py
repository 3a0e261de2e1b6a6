"""Plain DuckDB statements of what the jobs compute, to check them against a second engine.

Each lies in a ``.sql`` file beside the code that it restates. ``${name}`` in a file stands for the
statement in ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def sql_files() -> dict[str, Path]:
    """The library's statements, by name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_duckdb_sql(name: str) -> str:
    """One self-contained statement on the exported tables, which must be views of their names."""
    text = sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda included: f"(\n{build_duckdb_sql(included[1])})", text
    )
