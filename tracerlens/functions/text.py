"""Column expressions that read typed values out of free-text answers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import codebook as cb
from ._util import as_col

# Unicode white space (the characters Java's ``(?U)\s`` and Python's ``str.strip`` treat as
# space): ASCII tab to carriage return, space, next line, no-break space, Ogham space mark,
# the en quad to hair space range, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
# A plain decimal number: sign, digits with optional fraction (or a bare fraction), exponent.
_PLAIN_NUMBER = r"^[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?$"
# The two timestamp layouts of the export: M/d/yyyy H:mm:ss and yyyy-MM-dd HH:mm:ss.
_US_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d):([0-5]\d)$"
_ISO_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d):([0-5]\d)$"


def strip(c) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included.

    A character-set trim (``btrim``), not a regular expression, so it costs a
    scan of the ends of the string.
    """
    return F.btrim(as_col(c), F.lit(WHITE_SPACE))


def parse_number(c) -> Column:
    """The stripped text as a double when it is a plain decimal number, else null.

    ``try_cast`` alone would accept ``nan``, ``inf`` and ``3d``; the pattern guard
    keeps those out.
    """
    s = strip(c)
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast("double"))


# An amount as people type it: a fraction, or digits with a decimal part after a point or comma.
_AMOUNT = r"([0-9]+/[0-9]+|[0-9]+(?:[.,][0-9]+)?)"
_GAP = f"[{WHITE_SPACE}]*"


def typed_amount(c) -> Column:
    """``1/2``, ``2.5`` or ``2,5`` as a number; null for other text and a zero denominator."""
    parts = F.split(F.translate(as_col(c), ",", "."), "/")
    below = F.coalesce(F.get(parts, F.lit(1)), F.lit("1")).try_cast("double")
    return F.try_divide(F.get(parts, F.lit(0)).try_cast("double"), below)


def typed_months(c) -> Column:
    """Months from a typed waiting time such as ``1 tahun 6 bulan``, ``0,8 = 8 bulan`` or ``2,5``.

    The first amount with a unit counts (``bulan`` month, ``tahun`` year, in any case); months right
    after a year are added. Without a unit the whole text must be one amount. Anything else is null.
    """
    text = as_col(c)
    part = lambda pattern, i: F.regexp_extract(text, pattern, i)
    found = f"(?i){_AMOUNT}{_GAP}(bulan|tahun)(?:(?<=tahun){_GAP}{_AMOUNT}{_GAP}bulan)?"
    amount, more = typed_amount(part(found, 1)), part(found, 3)
    years = F.lower(part(found, 2)) == "tahun"
    return (F.when(years & (more != ""), amount * 12 + typed_amount(more)).when(years, amount * 12)
            .when(part(found, 2) != "", amount).when(F.regexp_like(strip(text), F.lit(f"^{_AMOUNT}$")), typed_amount(strip(text))))


def typed_count(c, none=cb.NONE_WORDS) -> Column:
    """The first run of digits of a typed count such as ``lebih dari 10``; 0 for a word that means none.

    Null for other text and for runs of over 18 digits, which a whole number cannot hold.
    """
    digits = F.regexp_extract(as_col(c), "[0-9]+", 0)
    return (F.when(digits != "", F.when(F.length(digits) <= 18, digits.try_cast("bigint")))
            .when(F.lower(strip(c)).isin(list(none)), F.lit(0).cast("bigint")))


def parse_timestamp(c) -> Column:
    """Submission time as local ``timestamp_ntz``; unreadable or impossible dates give null.

    The layout is recognised by pattern; the US layout is rewritten to ISO
    order with one replacement and both are read by ``try_cast`` to
    ``timestamp_ntz``. No session time zone or daylight-saving gap can shift a
    wall-clock time, and 31 February, month 13 or hour 24 give null. One cast
    per row keeps the expression cheap: the scan that feeds every report runs it.
    """
    s = strip(c)
    us_as_iso = F.regexp_replace(s, r"^(\d{1,2})/(\d{1,2})/(\d{4}) ", "$3-$1-$2 ")
    return (F.when(s.rlike(_US_TIME), us_as_iso.try_cast("timestamp_ntz"))
            .when(s.rlike(_ISO_TIME), s.try_cast("timestamp_ntz")))


def split_program(c) -> tuple[Column, Column]:
    """(diploma, program) either side of the first ``' - '``; program is null without one."""
    parts = F.split(as_col(c), " - ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def four_digit_year(c) -> Column:
    """The stripped year text when it is exactly four digits, else null."""
    s = strip(c)
    return F.when(s.rlike(r"^\d{4}$"), s)
