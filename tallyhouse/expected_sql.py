"""DuckDB reference queries for validating job output on data that fits on one machine.

Each query is in the ``sql`` folder next to its job and is written for clarity, not for scale. It may use the
views in ``sources/sql/current_rows.sql``, and a ``{{name}}`` placeholder inlines another query as a subquery.
"""

import re
from pathlib import Path

PACKAGE = Path(__file__).parent


def expected_sql(name: str, root: Path = PACKAGE) -> str:
    """Load the query ``name`` from the ``sql`` folders under ``root`` and render it as a self-contained statement."""
    return f"WITH\n{_render_statement('current_rows', PACKAGE)}\nSELECT * FROM (\n{_render_statement(name, root)}\n)"


def _render_statement(name: str, root: Path) -> str:
    (path,) = root.glob(f"*/sql/{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{_render_statement(match[1], PACKAGE)})",
        template,
    )
