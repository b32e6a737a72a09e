"""Number rules: integers, decimals, money and percent text parsed without guessing.

Spark's casts accept more than plain number text (exponents, ``NaN``, ``Infinity``, a
trailing ``d``), so every text-to-number conversion first checks a plain-number pattern.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions import rules
from salesmart.functions.text import col, text_key

# Plain integer text: optional sign, digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Plain decimal text: optional sign, digits with an optional point, no exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def parse_integer(c: Column | str) -> Column:
    """Trimmed integer text as int; anything else, and overflow, gives NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_decimal(c: Column | str, type_name: str = "decimal(18,2)") -> Column:
    """Trimmed decimal text cast to ``type_name`` (rounded half up); else NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(type_name))


def parse_double(c: Column | str) -> Column:
    """Trimmed decimal text as double; NaN, infinities and exponents give NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_quantity(c: Column | str, words: Mapping[str, int] = rules.QUANTITY_WORDS) -> Column:
    """Units: a quantity word by its key, else trimmed integer text, else NULL."""
    key = text_key(c)
    out = parse_integer(c)
    for word, n in reversed(list(words.items())):
        out = F.when(key == word, F.lit(n)).otherwise(out)
    return out


def parse_currency(c: Column | str, symbols: str = "$", type_name: str = "decimal(10,2)") -> Column:
    """Money text: currency symbols removed, then trimmed decimal text rounded to cents."""
    return parse_decimal(F.translate(col(c), symbols, ""), type_name)


def parse_number_words(
    c: Column | str, words: Iterable[tuple[str, int]] = rules.NUMBER_WORDS
) -> Column:
    """The value of the first number word found inside the lower-cased text, else NULL."""
    low = F.lower(col(c))
    out = F.lit(None).cast("double")
    for word, n in reversed(list(words)):
        out = F.when(low.contains(word), F.lit(float(n))).otherwise(out)
    return out


def null_out_of_range(x: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Keep numbers within [lo, hi]; others become NULL."""
    return F.when(x.between(F.lit(lo), F.lit(hi)), x)


def parse_percent(
    c: Column | str,
    words: Iterable[tuple[str, int]] = rules.NUMBER_WORDS,
    strict: bool = False,
) -> Column:
    """Discount percent text, by the first branch that applies.

    1. A number word inside the text (first in ``words`` order): its value.
    2. Text containing '%': the rest as a number.
    3. Text containing ',': the comma read as a decimal point.
    4. Otherwise a number from 0 to 100 inclusive.

    Anything else, ``NaN`` included, is NULL. ``strict=True`` accepts a number word only
    as the whole value and applies the 0-100 range to every branch.
    """
    c = col(c)
    words = list(words)
    if strict:
        key = F.lower(F.trim(c))
        word_value = F.lit(None).cast("double")
        for word, n in reversed(words):
            word_value = F.when(key == word, F.lit(float(n))).otherwise(word_value)
    else:
        word_value = parse_number_words(c, words)
    no_percent = parse_double(F.replace(c, F.lit("%"), F.lit("")))
    comma_point = parse_double(F.replace(c, F.lit(","), F.lit(".")))
    plain = parse_double(c)
    if strict:
        no_percent, comma_point = null_out_of_range(no_percent), null_out_of_range(comma_point)
    return (
        F.when(word_value.isNotNull(), word_value)
        .when(c.contains("%"), no_percent)
        .when(c.contains(","), comma_point)
        .otherwise(null_out_of_range(plain))
    )


def zero_to_null(c: Column | str, type_name: str = "decimal(9,4)") -> Column:
    """Decimal text as ``type_name`` with a zero turned into NULL; negatives stay."""
    return F.nullif(parse_decimal(c, type_name), F.lit(0).cast(type_name))
