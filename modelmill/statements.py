"""Loader for the `.sql` files next to the jobs, which define their expected output in DuckDB SQL.

A file can include a shared definition: `{{name}}` expands to the contents of `_name.sql`.
"""

import re
from collections.abc import Sequence
from pathlib import Path


def collect_sql_statements(
    packages: Sequence[str] = ("plans", "streaming")
) -> dict[str, str]:
    """Return the expanded SQL of each job in `packages` that has a `.sql` file, by job name."""
    sql_files = (
        path
        for name in packages
        for path in (Path(__file__).parent / name).rglob("*.sql")
    )
    templates = {path.stem: path.read_text() for path in sorted(sql_files)}

    def expand_includes(sql):
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: expand_includes(templates[f"_{match[1]}"]),
            sql,
        )

    return {
        name: expand_includes(sql)
        for name, sql in templates.items()
        if not name.startswith("_")
    }
