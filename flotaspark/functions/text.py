"""Text columns: display names, labels and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Picture shown for a person without one.
DEFAULT_PROFILE_IMAGE = "/static/img/default-profile.png"
# Picture shown for a vehicle without one.
DEFAULT_VEHICLE_IMAGE = "/static/img/vehiculos/default.png"
# Folder prefix stored with an uploaded vehicle picture.
VEHICLE_IMAGE_FOLDER = "static/img/vehiculos/"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_blank(a: Column | str, sep: str, b: Column | str) -> Column:
    """``a + sep + b`` where a NULL part counts as empty text ('Ana' + NULL -> 'Ana ')."""
    return F.concat(F.coalesce(col_of(a), F.lit("")), F.lit(sep), F.coalesce(col_of(b), F.lit("")))


def join_strict(a: Column | str, sep: str, b: Column | str) -> Column:
    """``a + sep + b``, NULL when either part is NULL."""
    return F.concat(col_of(a), F.lit(sep), col_of(b))


def float_text(c: Column | str) -> Column:
    """Shortest round-trip decimal text of a double, as Python's ``repr`` writes it.

    Spark (like Java) writes exponents outside [1e-3, 1e7) as ``1.0E-4``;
    Python switches to exponents only outside [1e-4, 1e16) and writes them as
    ``1e-05``. Both use the shortest digits that round-trip, so only the layout
    is rewritten here: 999.0 -> '999.0', -8.1116 -> '-8.1116', 0.0001 ->
    '0.0001', 1e16 -> '1e+16', NaN -> 'nan'.
    """
    x = col_of(c)
    s = x.cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    neg = F.startswith(mant, F.lit("-"))
    sign = F.when(neg, F.lit("-")).otherwise(F.lit(""))
    unsigned = F.regexp_replace(mant, "^-", "")
    # Significant digits without the point and without trailing zeros ("1.0" -> "1").
    digits = F.regexp_replace(F.regexp_replace(unsigned, "\\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    ndig = F.length(digits)
    # Python scientific layout: mantissa without a trailing ".0", exponent signed, 2+ digits.
    py_mant = F.regexp_replace(unsigned, "\\.0$", "")
    py_exp = F.concat(F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                      F.lpad(F.abs(exp).cast("string"), 2, "0"))
    scientific = F.concat(sign, py_mant, F.lit("e"), py_exp)
    # Small numbers Python still writes positionally: 1e-4 <= |x| < 1e-3.
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    # Large numbers Python still writes positionally: 1e7 <= |x| < 1e16.
    int_len = exp + 1
    large = F.concat(
        sign,
        F.when(ndig <= int_len, F.concat(F.rpad(digits, int_len, "0"), F.lit(".0")))
        .otherwise(F.concat(F.substr(digits, F.lit(1), int_len), F.lit("."),
                            F.substr(digits, int_len + 1))),
    )
    has_exp = F.contains(s, F.lit("E"))
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("nan"))
            .when(x == float("inf"), F.lit("inf"))
            .when(x == float("-inf"), F.lit("-inf"))
            .when(~has_exp, s)
            .when((exp >= 16) | (exp < -4), scientific)
            .when(exp < 0, small)
            .otherwise(large))


def before_first_comma(c: Column | str) -> Column:
    """Text before the first ',' (all of it when there is none); NULL stays NULL."""
    return F.substring_index(col_of(c), ",", 1)
