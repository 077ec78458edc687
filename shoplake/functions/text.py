"""Text helpers used by the storefront, routing and search jobs."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Whitespace for word counting: space, tab, line feed, carriage return,
# form feed and vertical tab.
_WS_RUN = r"[ \t\n\r\f\x0B]+"


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-whitespace characters (0 for empty text)."""
    pieces = F.split(text, _WS_RUN)
    return F.coalesce(F.size(F.filter(pieces, lambda x: x != F.lit(""))).cast("long"), F.lit(0).cast("long"))


def ascii_words(text: Column) -> Column:
    """Lower-cased text split into maximal runs of ASCII letters a-z."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([a-z]+)"), 1)


def unicode_tokens(text: Column) -> Column:
    """Lower-cased text split into maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([\p{L}\p{N}]+)"), 1)


def email_local_part(email: Column) -> Column:
    """Text before the first '@' of a trimmed address; NULL when '@' is absent, first or last."""
    e = F.trim(email)
    pos = F.instr(e, "@")
    ok = (pos > 1) & (pos < F.length(e))
    return F.when(ok, F.substring(e, F.lit(1), pos - 1))


def email_domain(email: Column) -> Column:
    """Text from the first '@' on (the '@' included); NULL when '@' is absent, first or last."""
    e = F.trim(email)
    pos = F.instr(e, "@")
    ok = (pos > 1) & (pos < F.length(e))
    return F.when(ok, F.substring(e, pos, F.length(e)))


def trim_ws(col: Column) -> Column:
    """Trim surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def like_escape(col: Column) -> Column:
    """Escape LIKE wildcards so a search text matches literally."""
    return F.regexp_replace(col, r"([\\%_])", r"\\$1")


def first_name(full: Column) -> Column:
    """First whitespace-separated token of a trimmed full name (NULL for blank)."""
    parts = F.filter(F.split(trim_ws(full), r"\s+"), lambda x: x != "")
    return F.get(parts, 0)


def last_names(full: Column) -> Column:
    """Remaining tokens of a trimmed full name joined by one space (NULL when there are none)."""
    parts = F.filter(F.split(trim_ws(full), r"\s+"), lambda x: x != "")
    return F.when(F.size(parts) > 1, F.array_join(F.slice(parts, 2, F.size(parts)), " "))
