"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries favor clarity over scalability, and the tests compare job output against them. They are stored in
the `sql` directories next to the jobs, one file per result, and use the default reporting period. The directive
`-- uses: a, b as c` lets a query, and any dependencies listed later, read results a and b as tables a and c.
"""

import re
from importlib import resources

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("themeloom.plans", "themeloom.streaming")
    for file in (resources.files(package) / "sql").iterdir()
}


def has_plain_sql(name: str) -> bool:
    """Return whether the result has a reference query. Models and estimates cannot be expressed in plain SQL."""
    return name in _SQL_FILES


def plain_sql(name: str) -> str:
    """Build a self-contained query for the result `name`, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str | None = None) -> None:
        sql = _SQL_FILES[query_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(*dependency.split(" as "))
        ctes.setdefault(alias or query_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
