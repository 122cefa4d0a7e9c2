"""DuckDB SQL reference implementations that the tests compare plan results against.

The queries are not designed to scale and share no code with the library. Each reads the tables as
views of the same name. A ``-- uses: a, b`` line includes other queries as named CTEs.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(9, 14),
    32,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
]
_WHITESPACE_CODE_POINTS += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_PLACEHOLDERS = {
    "$ws": f"'{''.join(map(chr, _WHITESPACE_CODE_POINTS))}'",
    r"\s": r"\s\v\x{85}\pZ",
}


def names() -> list[str]:
    """Return the names of all queries, including helpers used only as dependencies."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def _collect_sql_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    if name not in sql_by_name:
        body = (_FOLDER / f"{name}.sql").read_text()
        for dependency in re.findall(r"\w+", "".join(re.findall("-- uses:(.*)", body))):
            _collect_sql_dependencies(dependency, sql_by_name)
        sql_by_name[name] = body


def statement(name: str) -> str:
    """Build a self-contained SQL statement with the query's dependencies as CTEs.

    ``$ws`` expands to a string literal of all Unicode whitespace characters, and ``\\s`` inside a
    regex character class is extended to match the same set.
    """
    sql_by_name: dict[str, str] = {}
    _collect_sql_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in sql_by_name.items()
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    for placeholder, value in _PLACEHOLDERS.items():
        query = query.replace(placeholder, value)
    return query
