"""DuckDB reference SQL that defines each query's expected result independently of the Spark code.

Each statement is stored in the `sql` directory next to its query's module. It may read the input
tables, plus any statements from its own directory or `plans/sql` that it declares as dependencies
on its first line: `-- uses: a, b`.
"""

import re
from importlib.resources import files
from types import ModuleType

_SHARED_SQL_PACKAGE = "deskloom.plans"


def sql_text(module: ModuleType, name: str) -> str:
    """Load the named SQL statement for a module, with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        paths = [
            files(p) / "sql" / f"{cte_name}.sql"
            for p in (module.__package__, _SHARED_SQL_PACKAGE)
        ]
        sql = next((path for path in paths if path.is_file()), paths[0]).read_text(
            "utf-8"
        )
        header = re.match(r"-- uses: (.+)", sql)
        for dependency in header[1].split(", ") if header else ():
            collect_ctes(dependency)
        ctes.setdefault(cte_name, sql)

    collect_ctes(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
