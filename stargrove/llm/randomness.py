"""Column expressions for statistical randomness tests on tokens.

Each test returns a p-value under the null hypothesis that the token was drawn uniformly at random
from its alphabet. Words, identifiers, paths and sequential patterns get small p-values.
"""

import math
import string
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    btrim,
    cbrt,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    greatest,
    instr,
    isnotnull,
    least,
    lit,
    octet_length,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from stargrove.functions.numbers import once

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
# The symbols of each encoding in order of value, smallest alphabet first.
ALPHABETS = {
    "hex": _DIGITS + "abcdef",
    "upper_hex": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "upper_base36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}
P_VALUE_COLUMNS = ("p_symbols", "p_classes", "p_runs", "p_serial")

_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")


def infer_encoding(token: Column) -> Column:
    """Return the narrowest encoding matching the token, or null if none does or it has no letters.

    A single-case token without digits is more likely a word than base 32 or 36. It is classified as
    base 62, so that the missing case counts as evidence against randomness.
    """
    candidates = [
        when(
            (btrim(token, lit(alphabet)) == "")
            & (token.rlike("[0-9]") | lit(_UPPER + _LOWER in alphabet)),
            name,
        )
        for name, alphabet in ALPHABETS.items()
    ]
    return when(token.rlike("[A-Za-z]"), coalesce(*candidates))


def with_randomness_tests(df: DataFrame) -> DataFrame:
    """Add the ``encoding`` of each ``token``, a p-value per test, and the combined ``p_value``.

    Applies chi-squared tests on symbol frequencies and on character classes (digits, uppercase,
    lowercase and punctuation), a runs test around the alphabet's midpoint, and a serial correlation
    test. The p-values are combined with the Bonferroni correction. All are null for a token that
    has no encoding or only one character.
    """
    alphabet_map = create_map(*map(lit, chain(*ALPHABETS.items())))
    alphabet_size = F.length("alphabet")
    midpoint = (F.length("alphabet") + 1) / 2
    symbols = when(
        alphabet_size.isNotNull() & (F.length("token") > 1), split("token", "")
    )
    deviations = transform(symbols, lambda symbol: instr("alphabet", symbol) - midpoint)
    num_pairs = array_size("deviations") - 1
    lagged_slices = (F.slice("deviations", start, num_pairs) for start in (1, 2))
    tests = dict(
        zip(
            P_VALUE_COLUMNS,
            (_symbols_test(), _classes_test(), _runs_test(), _serial_test()),
        )
    )
    adjusted_p_value = least(*P_VALUE_COLUMNS) * len(P_VALUE_COLUMNS)
    return (
        df.withColumn("encoding", infer_encoding(col("token")))
        .withColumn("alphabet", alphabet_map[col("encoding")])
        .withColumn("deviations", deviations)
        .withColumn(
            "products", zip_with(*lagged_slices, lambda left, right: left * right)
        )
        .withColumns(
            {name: when(isnotnull("products"), test) for name, test in tests.items()}
        )
        .withColumn(
            "p_value", when(adjusted_p_value > 1, 1.0).otherwise(adjusted_p_value)
        )
        .drop("alphabet", "deviations", "products")
    )


def normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) for a standard normal Z using Abramowitz and Stegun formula 26.2.17."""

    def survival_function(value: Column) -> Column:
        t = 1 / (1 + 0.2316419 * F.abs(value))
        polynomial = lit(0.0)
        for coefficient in (
            1.330274429,
            -1.821255978,
            1.781477937,
            -0.356563782,
            0.319381530,
        ):
            polynomial = (polynomial + coefficient) * t
        upper_tail = polynomial * exp(value * value / -2) / math.sqrt(2 * math.pi)
        return when(value >= 0, upper_tail).otherwise(1 - upper_tail)

    return once(z, survival_function)


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate P(X > statistic) for a chi-squared X using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _symbols_test() -> Column:
    length = octet_length("token")
    alphabet_size = octet_length("alphabet")

    def add_squared_count(acc: Column, symbol: Column) -> Column:
        return acc + F.pow(length - octet_length(replace("token", symbol)), 2)

    sum_of_squares = aggregate(split("alphabet", ""), lit(0.0), add_squared_count)
    return chi_squared_tail(
        sum_of_squares * alphabet_size / length - length, alphabet_size - 1
    )


def _classes_test() -> Column:
    # The per-symbol test has little power on short tokens, whose symbol counts are too sparse.
    statistic, dof = lit(0.0), lit(-1)
    for pattern in map(lit, _CHARACTER_CLASSES):
        probability = regexp_count("alphabet", pattern) / F.length("alphabet")
        expected = F.length("token") * probability
        term = try_divide(F.pow(regexp_count("token", pattern) - expected, 2), expected)
        statistic = statistic + coalesce(term, lit(0.0))
        dof = dof + ceil(probability)
    return chi_squared_tail(statistic, dof)


def _runs_test() -> Column:
    # Adjacent symbols fall on opposite sides of the midpoint, ending a run, with probability 1/2.
    num_pairs = size("products")
    sign_changes = size(F.filter("products", lambda x: x < 0))
    return 2 * normal_tail(
        greatest(F.abs(2 * sign_changes - num_pairs) - 1, lit(0)) / sqrt(num_pairs)
    )


def _serial_test() -> Column:
    variance = (F.pow(F.length("alphabet"), 2) - 1) / 12
    sum_of_products = aggregate("products", lit(0.0), lambda acc, x: acc + x)
    return 2 * normal_tail(F.abs(sum_of_products) / variance / sqrt(size("products")))
