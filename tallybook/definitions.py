"""Reference SQL definitions of the predefined queries, for validating results without Spark.

Each package has a ``sql`` folder with one file per result, written for DuckDB over views named after the
input tables, for the default report date. The files implement the business rules directly, with no regard
for performance, so they are independent of the optimizations that make the Spark jobs scale.

Two header comments link the files. ``-- uses: a, b`` lists the definitions that a file depends on,
and ``-- given: a = b`` substitutes ``b`` for ``a`` in all of those dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def names() -> frozenset[str]:
    return frozenset(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained SELECT for the named result, with its dependencies inlined as CTEs."""
    ctes = {
        alias: build_statement(replacement)
        for alias, replacement in (
            item.split(" = ") for item in _parse_header_list("given", name)
        )
    }

    def add_dependencies(definition: str) -> None:
        for dependency in _parse_header_list("uses", definition):
            if _parse_header_list("given", dependency):
                ctes.setdefault(dependency, build_statement(dependency))
            elif dependency not in ctes:
                add_dependencies(dependency)
                ctes[dependency] = _load_sql_files()[dependency]

    add_dependencies(name)
    ctes[name] = _load_sql_files()[name]
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{sql.rstrip()}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _parse_header_list(keyword: str, name: str) -> list[str]:
    lines = re.findall(rf"^-- {keyword}: (.+)$", _load_sql_files()[name], re.MULTILINE)
    return [item for line in lines for item in line.split(", ")]
