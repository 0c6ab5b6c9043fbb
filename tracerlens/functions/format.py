"""Report number formatting: rounding and text labels for shares, money and means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col


def _format(x: Column, pattern: str) -> Column:
    """``format_number`` with a decimal pattern: half-even rounding of the exact binary value,
    as Python's ``%.nf`` does, and no thousands separators."""
    return F.call_function("format_number", x, F.lit(pattern))


def round_half_even(x, digits: int) -> Column:
    """Round as NumPy and pandas do: ``rint(x * 10^d) / 10^d`` (half to even on the scaled value)."""
    scale = float(10 ** digits)
    return F.rint(as_col(x) * scale) / scale


def percent_label(x, digits: int = 2) -> Column:
    """``12.34%``. ``format_number`` with an explicit pattern adds no thousands separators."""
    pattern = "0." + "0" * digits if digits else "0"
    return F.concat(_format(as_col(x), pattern), F.lit("%"))


def decimal_label(x, digits: int = 1) -> Column:
    """A number as text with a fixed number of decimals, e.g. ``4.5``."""
    pattern = "0." + "0" * digits if digits else "0"
    return _format(as_col(x), pattern)


def rupiah_millions_label(amount, digits: int = 1) -> Column:
    """``Rp3.8 juta``: an amount in rupiah shown in millions."""
    return F.concat(F.lit("Rp"), decimal_label(as_col(amount) / 1_000_000.0, digits), F.lit(" juta"))


def share(n, total) -> Column:
    """``(n / total) * 100`` in that order of operations; 0 when the total is 0 or null."""
    return F.coalesce(F.try_divide(as_col(n).cast("double"), as_col(total)) * 100.0, F.lit(0.0))
