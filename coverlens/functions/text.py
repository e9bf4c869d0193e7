"""Text helpers built from Spark's JVM string functions.

Spark's ``trim`` removes only spaces and ``initcap`` capitalises only after
spaces, so the labels need their own, still fully JVM-side, expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four ASCII separator controls, the set that a
# general-purpose "strip" removes from both ends of a text.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
_EDGE_WHITESPACE = rf"(?U)^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A cased character is lower-case, upper-case or title-case.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{Lt}"
_CASE_RUNS = rf"([{_CASED}]+|[^{_CASED}]+)"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, no-break spaces)."""
    return F.regexp_replace(col_of(c), _EDGE_WHITESPACE, "")


def title_case(c) -> Column:
    """Upper-case a cased letter that starts the text or follows an uncased one; lower-case the rest.

    The text is split into alternating runs of cased and uncased characters and
    each run gets an upper-case first character and a lower-case tail, so
    ``tele-impressora`` becomes ``Tele-Impressora`` and ``30h`` becomes ``30H``.
    """
    runs = F.regexp_extract_all(col_of(c), F.lit(_CASE_RUNS), 1)
    fixed = F.transform(
        runs,
        lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
    )
    return F.array_join(fixed, "")


def quote_literal(text: str) -> str:
    r"""Regex that matches ``text`` literally (``\Q...\E``), safe for any content."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def replace_literal_ignore_case(c, old: str, new: str) -> Column:
    """Replace every case-insensitive occurrence of ``old`` by ``new``, ignoring word boundaries."""
    replacement = new.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(col_of(c), "(?iu)" + quote_literal(old), replacement)


def is_blank_text(c) -> Column:
    """True for null or the empty string (not for white space)."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def contains_ci(text, query) -> Column:
    """Case-insensitive substring test where a null text counts as empty."""
    return F.lower(F.coalesce(col_of(text), F.lit(""))).contains(query)
