"""Text normalisation and French display formatting as column expressions.

Everything here compiles to built-in Spark expressions (regexp, translate,
format_number, date_format), so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: strip Unicode white space at both ends.
_TRIM = r"(?U)^\s+|\s+$"
# Combining diacritical marks left after canonical decomposition.
_MARKS = "[\u0300-\u036f]"

# Month abbreviations used in French dates, January to December.
FRENCH_MONTHS = ("janv.", "févr.", "mars", "avr.", "mai", "juin",
                 "juil.", "août", "sept.", "oct.", "nov.", "déc.")

# Narrow no-break space, the French digit-group separator.
GROUP_SEPARATOR = "\u202f"


def _accent_table() -> tuple[str, str]:
    """Precomposed characters and their base letter, derived from NFD.

    A character is mapped when its canonical decomposition is one base
    character followed only by marks in U+0300..U+036F; dropping those marks
    is what NFD plus mark removal does to it.
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x0370, 0x0530)) + list(
            range(0x1E00, 0x1F00)):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) > 1 and all("\u0300" <= m <= "\u036f" for m in nfd[1:]):
            src.append(ch)
            dst.append(nfd[0])
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def utrim(c: Column) -> Column:
    """Strip Unicode white space (tabs, no-break spaces...) at both ends."""
    return F.regexp_replace(c, _TRIM, "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or NULL when it is NULL or blank."""
    return F.nullif(utrim(c), F.lit(""))


def is_blank(c: Column) -> Column:
    """True for NULL or white-space-only text."""
    return c.isNull() | (utrim(c) == "")


def strip_accents(c: Column) -> Column:
    """Canonical decomposition with combining marks removed."""
    return F.regexp_replace(F.translate(c, _ACCENTED, _BASE), _MARKS, "")


def type_slug(c: Column) -> Column:
    """Lower-case, accent-free listing type with white-space runs as '-'."""
    return F.regexp_replace(strip_accents(F.lower(F.coalesce(c, F.lit("")))),
                            r"(?U)\s+", "-")


def status_slug(c: Column) -> Column:
    """Lower-case ASCII slug of a status; NULL when nothing is left."""
    s = F.regexp_replace(strip_accents(F.lower(c)), "[^a-z0-9]+", "-")
    return F.nullif(F.regexp_replace(s, "^-+|-+$", ""), F.lit(""))


def group_thousands(c: Column) -> Column:
    """Integer text with digits grouped by three using the French separator."""
    return F.regexp_replace(F.format_number(c.cast("long"), 0), ",", GROUP_SEPARATOR)


def euros(c: Column) -> Column:
    """'690 000 EUR' from a whole-euro amount."""
    return F.concat(group_thousands(c), F.lit(" EUR"))


def decimal_text(c: Column) -> Column:
    """A figure rounded to at most one place, printed with one decimal ('88.0')."""
    return c.cast("decimal(38,1)").cast("string")


def short_decimal(c: Column) -> Column:
    """A figure rounded to at most one place without a trailing '.0' ('88')."""
    return F.regexp_replace(decimal_text(c), r"\.0$", "")


def french_month(month: Column) -> Column:
    """French month abbreviation for a month number 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in FRENCH_MONTHS]), month)


def french_date(d: Column) -> Column:
    """'08 avr. 2026' from a date or a timestamp already in the wanted zone."""
    text = F.concat_ws(" ", F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
                       french_month(F.month(d)), F.year(d).cast("string"))
    return F.when(d.isNotNull(), text)

