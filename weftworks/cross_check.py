"""Independent DuckDB reference queries used to validate the library's results.

Each query lives in a ``sql`` folder next to the code it validates and reads input tables by name.
It can also reference other queries by file name. The macro ``{plain_number:area_raw}`` expands to
the expression in ``functions/sql/plain_number.sql`` with ``area_raw`` substituted for ``VALUE``.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_MACRO_PATTERN = re.compile(r"\{(\w+):([^{}]+)\}")
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained version of the named query, with its dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        query_name = pending.pop()
        dependencies[query_name] = sorted(
            set(_RELATION_PATTERN.findall(_load_sql_files()[query_name]))
            & _load_sql_files().keys()
        )
        pending.extend(dependencies[query_name])
    ctes = (
        f"{query_name} AS MATERIALIZED (\n{expand_macros(_load_sql_files()[query_name])}\n)"
        for query_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def expand_macros(sql: str) -> str:
    """Recursively expand ``{macro:argument}`` references in a SQL string."""
    return _MACRO_PATTERN.sub(
        lambda match: expand_macros(
            _load_sql_files()[match[1]].replace("VALUE", match[2])
        ),
        sql,
    )


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}
