"""Reference implementations of the jobs in plain DuckDB SQL over the source tables.

The statements in ``sql/`` are named after the jobs and favor readability over scalability, so they are easy to
verify. A statement can select from another by name, or inline its text with ``$name`` to apply it to different rows.
"""

import re
from pathlib import Path
from string import Template

from accessgov.functions.text import NULL_TOKENS, WHITE_SPACE

_TEMPLATE_PARAMS = {
    "null_tokens": "(" + ", ".join(f"'{token}'" for token in NULL_TOKENS) + ")",
    "white_space": " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE),
}


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements keyed by name, each with its dependencies prepended as CTEs."""
    sql_dirs = (Path(__file__).parent / "sql", *extra_dirs)
    templates = {
        path.stem: path.read_text()
        for sql_dir in sql_dirs
        for path in sorted(sql_dir.glob("*.sql"))
    }

    def render(name: str) -> str:
        subqueries = {
            ref: f"(\n{render(ref)})"
            for ref in re.findall(r"\$(\w+)", templates[name])
            if ref in templates
        }
        return Template(templates[name]).safe_substitute(_TEMPLATE_PARAMS | subqueries)

    def resolve_dependencies(name: str) -> list[str]:
        direct_refs = [
            ref
            for ref in re.findall(r"(?:FROM|JOIN) (\w+)", render(name))
            if ref in templates
        ]
        return list(
            dict.fromkeys(
                dep
                for ref in dict.fromkeys(direct_refs)
                for dep in (*resolve_dependencies(ref), ref)
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{render(cte_name)})"
            for cte_name in (*resolve_dependencies(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in templates}
