"""Load the reference SQL definitions that tests run on DuckDB and compare with Spark's results.

A definition references input tables and other definitions by name, and declares the latter as dependencies
in a comment such as ``-- uses: processed_orders``.
"""

import re
from pathlib import Path

import lanecost

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_definition_files(*extra_folders: Path) -> dict[str, Path]:
    """Map each definition name to its SQL file, searching the package and any extra folders."""
    folders = Path(lanecost.__file__).parent, *extra_folders
    return {file.stem: file for folder in folders for file in folder.rglob("*.sql")}


def build_sql_definition(name: str, *extra_folders: Path) -> str:
    """Build a single SQL statement over the input tables, with all dependencies inlined as CTEs."""
    files = find_definition_files(*extra_folders)
    ctes = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
