"""SQL-text builders for the long text expressions (member tables, prompts, pages).

A report page is one expression of a few hundred functions.  Writing it as
SQL text and parsing it once (``F.expr``) builds the plan in one call
instead of hundreds; the expressions are the same built-in functions as
the Column helpers in ``text.py`` and give the same results.
"""

from __future__ import annotations

from sprintscope.functions.text import SAFE_TAGS


def lit(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def concat(*parts: str) -> str:
    return "concat(" + ", ".join(parts) + ")"


def num(x: str) -> str:
    """Plain decimal text of a number: no exponent, no trailing '.0'; null is ''."""
    s = f"CAST(CAST({x} AS DOUBLE) AS STRING)"
    via_decimal = (
        f"regexp_replace(regexp_replace(CAST(CAST(CAST({x} AS DOUBLE) AS DECIMAL(38,12)) AS STRING), "
        f"{lit('0+$')}, ''), {lit(r'\.$')}, '')"
    )
    return f"coalesce(CASE WHEN contains({s}, 'E') THEN {via_decimal} ELSE regexp_replace({s}, {lit(r'\.0$')}, '') END, '')"


def esc(x: str) -> str:
    """HTML-escaped text of a value; null is ''."""
    out = f"coalesce(CAST({x} AS STRING), '')"
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = f"replace({out}, {lit(raw)}, {lit(entity)})"
    return out


def safe(x: str) -> str:
    """Escaped text with simple formatting tags (no attributes) restored."""
    tags = "|".join(SAFE_TAGS)
    return f"regexp_replace({esc(x)}, {lit('(?i)&lt;(/?)(' + tags + r')\s*(/?)&gt;')}, '<$1$2$3>')"


def display(x: str) -> str:
    return f"substring_index({x}, '@', 1)"
