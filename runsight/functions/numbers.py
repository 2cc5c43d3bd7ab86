"""Exact rounding and number-to-text formatting.

Ratios are rounded half up with integer arithmetic, so a value such as
5,368,709 bytes (0.0049999989 GB) never rounds twice on its way to two places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = 1 << 30


def ratio_half_up(num: Column, den: Column, places: int, precision: int = 18) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    Both inputs are integral. NULL when either is NULL or ``den`` is 0.
    """
    scale = 10**places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    mag = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    step = F.abs(d) * F.lit(2)
    # Subtracting the remainder first makes the division exact: no rounding inside.
    q = ((mag - F.pmod(mag, step)) / step).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    result = (signed / F.lit(scale)).cast(f"decimal({precision},{places})")
    return F.when(d != 0, result)


def ms_to_seconds(ms: Column) -> Column:
    """Milliseconds to seconds as ``decimal(18,3)``; exact."""
    return (ms.cast("decimal(18,0)") / F.lit(1000)).cast("decimal(18,3)")


def bytes_to_gb(b: Column) -> Column:
    """Bytes to GB (2^30 bytes) rounded half up to 2 places, as ``decimal(18,2)``."""
    return ratio_half_up(b, F.lit(GIB), 2)


def fixed_text(value: Column, places: int) -> Column:
    """A number printed in plain digits with exactly ``places`` decimals (``7.0``)."""
    return F.round(value.cast("decimal(38,6)"), places).cast(f"decimal(38,{places})").cast("string")


def trimmed_text(value: Column, places: int) -> Column:
    """A number rounded half up to ``places`` and printed without trailing zeros or point."""
    text = fixed_text(value, places)
    if places == 0:
        return text
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*[1-9])0+$", "$1"), r"\.0+$", "")
