"""Quoting and escaping for SQL expression strings.

Wide projections are written as SQL strings: one ``selectExpr`` builds sixty columns with a handful
of JVM calls, whereas ``Column`` objects would need thousands.
"""

import re


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaped to prevent ``${variable}`` substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive ``expression`` in a generator so that it is evaluated once per row.

    Spark inlines a projected expression into every filter that references it, but does not inline
    generators.
    """
    return f"explode(array({expression}))"
