"""Composition of reference SQL statements.

Reference statements are written for DuckDB against the raw tables registered
as views under their own names. A statement may read other statements' results
by name; ``compose`` inlines those as common table expressions, so every
finished statement reads only the raw tables.
"""

from __future__ import annotations


def compose(main: str, *steps: tuple[str, str]) -> str:
    """``main`` preceded by the named ``steps`` (in dependency order) as CTEs."""
    if not steps:
        return main
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in steps)
    return f"WITH {ctes}\nSELECT * FROM (\n{main}\n)"
