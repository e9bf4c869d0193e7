"""Normalisation of posting, job-title and level labels as Spark column expressions.

Each function maps a raw string column to clean columns with no Python UDF, so
the work stays inside whole-stage code generation and runs on every executor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlens import profile as P
from coverlens.functions.text import (
    col_of,
    is_blank_text,
    replace_literal_ignore_case,
    strip,
    title_case,
)


def unit_code(raw, prof: P.Profile = P.DEFAULT_PROFILE) -> Column:
    """Unit code from a ``SECTOR/UNIT`` posting.

    Null or empty is "Não Informado"; blank, ``-`` or ``nan`` is "Outro"; with a
    slash, the second piece; a head-office alias alone is the head office;
    anything else is the trimmed, upper-cased text.
    """
    raw = col_of(raw)
    s = F.upper(strip(raw))
    second = strip(F.split_part(s, F.lit("/"), F.lit(2)))
    return (
        F.when(is_blank_text(raw), F.lit(P.NOT_INFORMED))
        .when(s.isin(*prof.other_postings), F.lit(P.OTHER))
        .when(s.contains("/"), second)
        .when(s.isin(*prof.head_office_aliases), F.lit(prof.head_office_code))
        .otherwise(s)
    )


def unit_type(code, prof: P.Profile = P.DEFAULT_PROFILE, other: bool = True) -> Column:
    """Unit type from a unit code: head office, capital, other or inland.

    With ``other=False`` the "Outro" class is not used, as when the dashboard
    falls back to classifying a bare code.
    """
    u = F.upper(col_of(code))
    expr = F.when(u == F.lit(prof.head_office_code), F.lit(P.UNIT_TYPE_HEAD_OFFICE)).when(
        u.isin(*prof.capital_codes), F.lit(P.UNIT_TYPE_CAPITAL)
    )
    if other:
        expr = expr.when(u.isin(*prof.other_unit_codes), F.lit(P.OTHER))
    return expr.otherwise(F.lit(P.UNIT_TYPE_INLAND))


def job_grade(raw, prof: P.Profile = P.DEFAULT_PROFILE) -> Column:
    """Grade from the codes found in the raw title, first rule wins; case-sensitive."""
    raw = col_of(raw)
    expr = F.when(is_blank_text(raw), F.lit(P.NOT_INFORMED))
    for grade, codes in prof.grade_rules:
        expr = expr.when(reduce(lambda a, b: a | b, [raw.contains(code) for code in codes]), F.lit(grade))
    return expr.otherwise(F.lit(prof.default_grade))


# Code suffixes removed from a job title: "(text) - digits" anywhere, then a
# trailing "- digits".
_BRACKET_CODE = r"(?U)\s*\([^)]*\)\s*-\s*\d+"
_TRAILING_CODE = r"(?U)\s*-\s*\d+$"


def job_title(raw, prof: P.Profile = P.DEFAULT_PROFILE) -> Column:
    """Clean job title: codes removed, title-cased, abbreviations expanded and accents restored."""
    raw = col_of(raw)
    t = F.regexp_replace(F.regexp_replace(strip(raw), _BRACKET_CODE, ""), _TRAILING_CODE, "")
    t = title_case(strip(t))
    for old, new in prof.title_substitutions:
        t = replace_literal_ignore_case(t, old, new)
    return F.when(is_blank_text(raw), F.lit(P.NOT_INFORMED)).otherwise(strip(t))


def level(raw, prof: P.Profile = P.DEFAULT_PROFILE) -> Column:
    """Requested level by the first Roman-numeral substring, in the order VI, V, IV, III, II, I.

    Because ``V`` is tested before ``IV``, level IV maps to ``RSC-V``; this is
    the published behaviour.  Null or empty is the default level.
    """
    raw = col_of(raw)
    s = F.upper(strip(raw))
    expr = F.when(is_blank_text(raw), F.lit(prof.default_level))
    for numeral in prof.level_order:
        expr = expr.when(s.contains(numeral), F.lit(P.LEVEL_PREFIX + numeral))
    return expr.otherwise(s)


def level_strict(raw, prof: P.Profile = P.DEFAULT_PROFILE) -> Column:
    """Requested level by whole Roman numerals: the last letter run that is I..VI decides."""
    raw = col_of(raw)
    s = F.upper(strip(raw))
    tokens = F.regexp_extract_all(s, F.lit(r"(\p{L}+)"), 1)
    numerals = F.array(*[F.lit(n) for n in prof.level_numerals])
    valid = F.filter(tokens, lambda t: F.array_contains(numerals, t))
    last = F.element_at(valid, -1)
    return (
        F.when(is_blank_text(raw), F.lit(prof.default_level))
        .when(F.size(valid) > 0, F.concat(F.lit(P.LEVEL_PREFIX), last))
        .otherwise(s)
    )


def blank_cell_to_nan(c, prof: P.Profile = P.DEFAULT_PROFILE) -> Column:
    """A spreadsheet cell that is null, empty or an NA token becomes the text ``nan``."""
    c = col_of(c)
    return F.when(is_blank_text(c) | c.isin(*prof.blank_cell_tokens), F.lit(P.BLANK_CELL_TEXT)).otherwise(c)
