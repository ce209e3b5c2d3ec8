"""Reference SQL definitions of the query results.

Each package stores them in its ``sql`` directory, written for DuckDB over views named after the
``PlantTables``. They compute results second by second and are not meant to scale, so they serve as both
documentation and an independent check of the Spark jobs. ``${name}`` references another definition.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Load ``<name>.sql`` and recursively inline the definitions it references as subqueries."""
    for sql_dir in (*_PACKAGE_DIR.glob("*/sql"), *extra_dirs):
        if (path := sql_dir / f"{name}.sql").exists():
            template = Template(path.read_text(encoding="utf-8"))
            subqueries = {
                ref: load_sql_definition(ref, *extra_dirs)
                for ref in template.get_identifiers()
            }
            return template.substitute(
                {ref: f"(\n{sql})" for ref, sql in subqueries.items()}
            )
    raise KeyError(f"There is no SQL definition of {name!r}.")
