"""String column expressions: export-safe text, byte-budget cuts, lenient integers.

All are built from JVM-side Spark functions so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space PHP-style trimming removes: space, tab, newline, carriage return, NUL and vertical tab.
TRIM_CHARACTERS = " \t\n\r\x00\x0b"
# Characters stripped around id-list lines: spaces, tabs, carriage returns and newlines.
LINE_TRIM_CHARACTERS = " \t\r\n"


def sanitize(col: Column, replacements: Mapping[str, str]) -> Column:
    """Replace or remove single characters in one ``translate`` pass.

    Characters mapped to one character are replaced, those mapped to ``''`` are
    deleted. NULL stays NULL.
    """
    singles = [(k, v) for k, v in replacements.items() if v != ""]
    drops = [k for k, v in replacements.items() if v == ""]
    if any(len(k) != 1 or len(v) > 1 for k, v in replacements.items()):
        out = col
        for needle, replacement in replacements.items():
            out = F.replace(out, F.lit(needle), F.lit(replacement))
        return out
    matching = "".join(k for k, _ in singles) + "".join(drops)
    replace = "".join(v for _, v in singles)
    return F.translate(col, matching, replace)


def truncate_bytes(col: Column, budget: Column | int) -> Column:
    """Shorten text to a UTF-8 byte budget at a word boundary.

    Text shorter than ``budget`` bytes is unchanged. Otherwise the first
    ``budget - 3`` bytes are kept, a split trailing character is dropped, the
    text is cut before the last space and ``...`` is appended; with no space
    only ``...`` remains. The budget is clamped to at least 3.
    """
    budget_col = F.greatest(F.lit(budget) if isinstance(budget, int) else budget, F.lit(3))
    head = F.make_valid_utf8(F.substring(col.cast("binary"), F.lit(1), budget_col - 3).cast("string"))
    cut = F.concat(F.regexp_extract(head, r"(?s)^(.*) ", 1), F.lit("..."))
    return F.when(col.isNull(), None).when(F.octet_length(col) < budget_col, col).otherwise(cut)


def leading_int(col: Column, default: int | None = 0) -> Column:
    """The integer a lenient cast reads from the start of a string.

    ``'12.7'`` gives 12 and ``' 42x'`` gives 42; text with no leading digits,
    an empty string, NULL or an out-of-range value give ``default``.
    """
    digits = F.regexp_extract(col, r"^[ \t\n\r\x0B\f]*([+-]?[0-9]+)", 1)
    value = F.when(digits != "", digits.try_cast("int"))
    return value if default is None else F.coalesce(value, F.lit(default))


def php_trim(col: Column, characters: str = TRIM_CHARACTERS) -> Column:
    """Trim the given characters from both ends (``trim`` alone keeps tabs and newlines)."""
    return F.btrim(col, F.lit(characters))


def lpad_to(col: Column, width: int, pad: str = "0") -> Column:
    """Left-pad only values shorter than ``width``; longer values stay whole."""
    return F.when(F.char_length(col) < width, F.lpad(col, width, pad)).otherwise(col)


def before_first(col: Column, delimiter: str) -> Column:
    """The part of a string before the first ``delimiter``, or all of it."""
    return F.substring_index(col, delimiter, 1)


def contains_any(col: Column, terms) -> Column:
    """True when any of ``terms`` is a case-sensitive substring; NULL never matches."""
    terms = [t for t in terms if t != ""]
    if not terms:
        return F.lit(False)
    hit = F.lit(False)
    for term in terms:
        hit = hit | F.contains(col, F.lit(term))
    return F.coalesce(hit, F.lit(False))
