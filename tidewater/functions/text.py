"""String Column expressions: tokenising, field splitting and text rendering.

All of these are built-in Spark SQL expressions, so they run inside whole-stage code
generation with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white-space set: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
NON_WHITESPACE_RUN = "[^ \\t\\n\\x0B\\f\\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line: Column | str) -> Column:
    """Split on the single space character U+0020, the way ``String.split(" ")`` does.

    Leading and inner empty tokens are kept and trailing ones dropped; an empty line gives
    one empty token and a line made only of spaces gives none.  ``a  b  `` yields
    ``["a", "", "b"]`` and `` a`` yields ``["", "a"]``.  Other white space (tabs, no-break
    spaces) stays inside tokens.
    """
    c = _col(line)
    trimmed = F.rtrim(c)  # Spark's rtrim removes trailing U+0020 only
    return (
        F.when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_fields(line: Column | str, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty fields (``String.split``)."""
    c = _col(line)
    quoted = "\\Q" + sep + "\\E"
    stripped = F.regexp_replace(c, f"({quoted})+$", "")
    return (
        F.when((c != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def whitespace_tokens(line: Column | str) -> Column:
    """Maximal runs of characters between ASCII white space, in order.

    Non-ASCII spaces such as U+00A0 belong to tokens; a blank or empty line gives ``[]``.
    """
    return F.regexp_extract_all(_col(line), F.lit(NON_WHITESPACE_RUN), 0)


def first_token(text: Column | str) -> Column:
    """The first run of non-white-space characters, or ``''`` for a null or blank value."""
    c = _col(text)
    return F.coalesce(F.regexp_extract(c, NON_WHITESPACE_RUN, 0), F.lit(""))


def derive_date_text(time: Column | str) -> Column:
    """The first ten characters of a time string, unparsed; null stays null."""
    return F.substring(_col(time), 1, 10)


def join_fields(*cols: Column | str, sep: str = ",") -> Column:
    """Join values as text with a separator, writing a null value as an empty field."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def format_id_list(ids: Column | str) -> Column:
    """Render an array of numbers sorted ascending as ``[a,b,c]`` (no spaces)."""
    sorted_ids = F.array_sort(_col(ids))
    return F.concat(F.lit("["), F.array_join(F.transform(sorted_ids, lambda x: x.cast("string")), ","), F.lit("]"))


def format_text(template: str, *cols: Column | str) -> Column:
    """``printf``-style text from a template and columns, e.g. ``format_text("rowkey %d", "n")``."""
    return F.format_string(template, *[_col(c) for c in cols])


def greeting(name: Column | str, prefix: str = "Name: ") -> Column:
    """``prefix`` followed by the value, e.g. ``Name: Justin``."""
    return F.concat(F.lit(prefix), _col(name))
