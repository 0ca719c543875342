"""String, date and array Column functions.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sprintscope.config import WHITE_SPACE


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs, NBSP and the like)."""
    return F.btrim(_c(c), F.lit(WHITE_SPACE))


def normalize_id(c) -> Column:
    """Join key for person ids: upper-cased, outer Unicode white space removed."""
    return strip_unicode(F.upper(_c(c)))


def whole_days(start, end) -> Column:
    """Elapsed whole days from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", _c(start), _c(end))


def long_date(ts) -> Column:
    """A timestamp as ``January 06, 2025``."""
    return F.date_format(_c(ts), "MMMM dd, yyyy")


def display_name(assignee) -> Column:
    """Text before the first ``@`` of a name or address, or all of it."""
    return F.substring_index(_c(assignee), "@", 1)


def first_name(name) -> Column:
    """First white-space separated word of a name ('' when there is none)."""
    return F.regexp_extract(_c(name), r"(?U)\S+", 0)


def join_array(c) -> Column:
    """Elements joined by ', ' in stored order; null elements are skipped."""
    return F.array_join(_c(c), ", ")


def number_text(c) -> Column:
    """A double as plain decimal text: no exponent, no trailing '.0'; null is ''."""
    x = _c(c)
    plain = F.regexp_replace(x.cast("string"), r"\.0$", "")
    via_decimal = F.regexp_replace(
        F.regexp_replace(x.cast("decimal(38,12)").cast("string"), r"0+$", ""), r"\.$", ""
    )
    text = F.when(x.cast("string").contains("E"), via_decimal).otherwise(plain)
    return F.coalesce(text, F.lit(""))


def html_escape(c) -> Column:
    """Escape ``& < > " '`` so data values cannot form markup; null becomes ''."""
    x = F.coalesce(_c(c).cast("string"), F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        x = F.replace(x, F.lit(raw), F.lit(entity))
    return x


# Markup the commentary may keep: simple formatting tags without attributes.
SAFE_TAGS = (
    "b", "i", "u", "em", "strong", "p", "br", "ul", "ol", "li",
    "h2", "h3", "h4", "h5", "table", "thead", "tbody", "tr", "th", "td",
    "span", "div", "hr", "small", "code", "pre", "blockquote",
)


def safe_markup(c) -> Column:
    """Escape model text, then restore simple formatting tags without attributes.

    Scripts, styles, event handlers and links stay escaped, so no element
    other than the listed formatting tags survives.
    """
    escaped = html_escape(c)
    tags = "|".join(SAFE_TAGS)
    return F.regexp_replace(escaped, rf"(?i)&lt;(/?)({tags})\s*(/?)&gt;", "<$1$2$3>")

