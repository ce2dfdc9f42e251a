"""Column expressions for rewriting free-text phone numbers as E.164.

The country rules (calling code and trunk rule) and the city area codes come
from tables joined onto the rows (see ``operators.cleaning.normalize_phone_column``);
the expressions here only combine the joined values. Any failure gives ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trunk-prefix rules of the dialling table.
DROP_ZERO = "drop_zero"            # drop one leading 0
FRANCE_10DIGIT = "france_10digit"  # drop a leading 0 only from a 10-digit number
# "keep_zero" and "none" keep the digits as written.

# The shared North American calling code, whose numbers have exactly 10 digits.
NANP_CODE = "1"
# Shortest national number accepted for any calling code.
MIN_NATIONAL_DIGITS = 8
# A number of at most this many digits is local and may get the city's area code.
LOCAL_MAX_DIGITS = 8


def given_phone(stripped: Column) -> Column:
    """The stripped phone; null, blank and 'nan' give null."""
    return F.when((stripped != "") & (F.lower(stripped) != "nan"), stripped)


def phone_digits(stripped: Column) -> Column:
    """The ASCII digits of the text, in order."""
    return F.regexp_replace(stripped, "[^0-9]", "")


def has_plus(stripped: Column) -> Column:
    return F.coalesce(stripped.startswith("+"), F.lit(False))


def apply_trunk_rule(digits: Column, rule: Column) -> Column:
    starts_zero = digits.startswith("0")
    drop = (((rule == DROP_ZERO) & starts_zero)
            | ((rule == FRANCE_10DIGIT) & starts_zero & (F.length(digits) == 10)))
    return F.when(drop, F.substring(digits, 2, 1 << 30)).otherwise(digits)


def add_area_code(digits: Column, area_code: Column) -> Column:
    """Prepend a known, non-empty area code to a local number not already starting with it."""
    prepend = ((F.length(digits) <= LOCAL_MAX_DIGITS) & area_code.isNotNull() & (area_code != "")
               & ~digits.startswith(area_code))
    return F.when(F.coalesce(prepend, F.lit(False)), F.concat(area_code, digits)).otherwise(digits)


def without_nanp_prefix(code: Column, national: Column) -> Column:
    """A North American number of 11 digits loses its leading 1; others stay."""
    drop = (code == NANP_CODE) & (F.length(national) == 11) & national.startswith("1")
    return F.when(drop, F.substring(national, 2, 1 << 30)).otherwise(national)


def format_e164(code: Column, national: Column) -> Column:
    """'+' code digits after the length checks; '' when they fail."""
    valid = ((code != "") & (F.length(national) >= MIN_NATIONAL_DIGITS)
             & ((code != NANP_CODE) | (F.length(national) == 10)))
    return F.when(valid, F.concat(F.lit("+"), code, national)).otherwise(F.lit(""))
