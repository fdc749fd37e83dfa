"""Text normal forms used to unify spellings of cities, states and categories."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.missing import is_missing_text


@cache
def _accent_table() -> tuple[str, str]:
    """Pairs (precomposed character, what it is without marks), from the canonical
    decomposition of every character that is one base character with marks."""
    source, target = [], []
    for code in range(0xC0, sys.maxunicode + 1):
        ch = chr(code)
        if 0xD800 <= code < 0xE000 or not unicodedata.decomposition(ch):
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed != ch and all(unicodedata.combining(m) for m in decomposed[1:]):
            source.append(ch)
            target.append(decomposed[0])
    return "".join(source), "".join(target)


def strip_accents(col: Column) -> Column:
    """Remove accents: precomposed letters map to their base letter and any
    remaining combining mark is dropped."""
    return F.regexp_replace(F.translate(col, *_accent_table()), r"\p{M}+", "")


def squeeze_spaces(col: Column) -> Column:
    """Trim outer white space and make inner runs one space."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def normal_form(col: Column | str) -> Column:
    """Accents removed, lower case, trimmed, inner white space squeezed.

    NULL for NULL or an empty result.
    """
    c = F.col(col) if isinstance(col, str) else col
    out = squeeze_spaces(F.lower(strip_accents(c)))
    return F.when(out != "", out)


def state_code(col: Column | str) -> Column:
    """State trimmed and upper-cased; NULL for NULL or blank."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.upper(F.trim(c))
    return F.when(out != "", out)


def category_key(col: Column | str) -> Column:
    """Category trimmed and lower-cased; NULL when missing (NULL, blank or a token)."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.lower(F.trim(c))
    return F.when(~is_missing_text(c) & (out != ""), out)


def status_key(col: Column | str) -> Column:
    """Lifecycle status trimmed and lower-cased; NULL when missing or blank."""
    return category_key(col)
