"""Parse numbers from formatted strings such as ``₹1,250``, ``31%`` and ``12,408``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricevault.functions.text import trim_white_space
from pricevault.schemas import PERCENTAGE, PRICE, RATING

_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_DIGITS_PATTERN = r"\A[0-9]++\z"


@dataclass(frozen=True)
class NumberFormat:
    """The input format and target SQL type of a numeric field.

    Strings are cast directly to the exact numeric type, rounding half up. Casting via double would
    accept ``12f`` and ``nan`` and would round ties incorrectly.
    """

    sql_type: str
    decoration: str = ""
    pattern: str = _DECIMAL_PATTERN

    def clean(self, raw: Column | str) -> Column:
        """Strip formatting characters and surrounding whitespace."""
        for symbol in self.decoration:
            raw = F.replace(raw, F.lit(symbol))
        return trim_white_space(raw)

    def is_number(self, cleaned: Column | str) -> Column:
        return F.regexp_like(cleaned, F.lit(self.pattern))


MONEY_FORMAT = NumberFormat(PRICE, "₹,")
PERCENTAGE_FORMAT = NumberFormat(PERCENTAGE, "%")
RATING_FORMAT = NumberFormat(RATING)
COUNT_FORMAT = NumberFormat("int", ",", _DIGITS_PATTERN)
