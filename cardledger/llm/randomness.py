"""Statistical randomness tests for a single token, implemented as column expressions.

The null hypothesis is that the token's symbols were drawn independently and uniformly from the
alphabet of its encoding, as in a generated key. Words, paths and identifiers violate it.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.llm.columns import let, total

_DIGITS = "0123456789"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()
_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[^a-zA-Z]")
_CHUNK_SIZE = 4_096
_MIN_P_VALUE = 1e-300
# The runs and serial correlation tests are highly correlated, so the four act as three independent tests.
_EFFECTIVE_TESTS = 3


class Encoding(NamedTuple):
    """A binary-to-text encoding and the regex that detects it."""

    name: str
    alphabet: str
    pattern: str


# Smallest alphabet first. Base32 and base36 require a digit so single-case words do not match.
ENCODINGS = (
    Encoding("decimal", _DIGITS, "[0-9]+"),
    Encoding("lower_hex", _DIGITS + _LOWER[:6], "[0-9a-f]+"),
    Encoding("upper_hex", _DIGITS + _UPPER[:6], "[0-9A-F]+"),
    Encoding("base32", _UPPER + "234567", "(?=.*[2-7])[A-Z2-7]+"),
    Encoding("lower_base36", _DIGITS + _LOWER, "(?=.*[0-9])[0-9a-z]+"),
    Encoding("upper_base36", _DIGITS + _UPPER, "(?=.*[0-9])[0-9A-Z]+"),
    Encoding("base62", _UPPER + _LOWER + _DIGITS, "[0-9A-Za-z]+"),
    Encoding("base64", _UPPER + _LOWER + _DIGITS + "+/", ".+"),
)


def detect_encoding(token: Column) -> Column:
    """Return the ``name`` and ``alphabet`` of the most restrictive encoding matching ``token``."""
    candidates = [
        F.when(
            token.rlike(f"^{pattern}$"),
            F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet")),
        )
        for name, alphabet, pattern in ENCODINGS
    ]
    return F.coalesce(*candidates)


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Return the combined p-value of all tests. Low values indicate a non-random token.

    The tests use large-sample approximations, so the result is imprecise for short tokens.
    """

    def run_tests(symbols: Column) -> Column:
        num_pairs = F.length(symbols) - 1
        return let(
            _neighbour_sums(symbols, alphabet),
            lambda sums: _combine_p_values(
                _symbol_uniformity_p_value(symbols, alphabet),
                _class_uniformity_p_value(symbols, alphabet),
                _runs_p_value(total(sums["crossings"]), num_pairs),
                _serial_correlation_p_value(
                    total(sums["products"]), num_pairs, F.length(alphabet)
                ),
            ),
        )

    return let(F.translate(token, "-_", "+/"), run_tests)


def _symbol_uniformity_p_value(symbols: Column, alphabet: Column) -> Column:
    """Run a chi-squared test that all symbols of the alphabet are equally frequent."""
    expected = F.octet_length(symbols) / F.length(alphabet)

    def chi_squared_term(symbol: Column) -> Column:
        observed = F.octet_length(symbols) - F.octet_length(F.replace(symbols, symbol))
        return (observed - expected) ** 2 / expected

    statistic = total(F.transform(F.split(alphabet, ""), chi_squared_term))
    return _chi_squared_tail(statistic, F.length(alphabet) - 1)


def _class_uniformity_p_value(symbols: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on the counts of lowercase, uppercase and other characters.

    This needs a much smaller sample than the per-symbol test.
    """

    def chi_squared_term(pattern: str) -> Column:
        observed = F.regexp_count(symbols, F.lit(pattern))
        fraction = F.regexp_count(alphabet, F.lit(pattern)) / F.length(alphabet)
        return let(
            fraction * F.length(symbols),
            lambda expected: F.try_divide((observed - expected) ** 2, expected),
        )

    def compute_p_value(terms: Column) -> Column:
        dof = F.size(terms) - 1
        return F.when(dof > 0, _chi_squared_tail(total(terms), dof)).otherwise(1.0)

    return let(
        F.array_compact(F.array(*map(chi_squared_term, _CHARACTER_CLASSES))),
        compute_p_value,
    )


def _runs_p_value(num_crossings: Column, num_pairs: Column) -> Column:
    """Return the p-value of a runs test on the lower and upper halves of the alphabet."""
    return _two_sided_p_value((2 * num_crossings - num_pairs) / F.sqrt(num_pairs))


def _serial_correlation_p_value(
    product_sum: Column, num_pairs: Column, alphabet_size: Column
) -> Column:
    """Return the p-value of a lag-1 serial correlation test."""
    variance = (alphabet_size**2 - 1) / 12
    return _two_sided_p_value(product_sum / variance / F.sqrt(num_pairs))


def _neighbour_sums(symbols: Column, alphabet: Column) -> Column:
    """Sum the lag-1 ``products`` and zero ``crossings`` of the symbols' centred alphabet positions.

    Sums are computed per chunk to limit memory use on multi-megabyte tokens.
    """
    midpoint = (F.length(alphabet) + 1) / 2

    def multiply_adjacent(centred: Column) -> Column:
        next_values = F.slice(centred, 2, F.size(centred))
        return F.transform(
            next_values, lambda value, prev_idx: value * F.get(centred, prev_idx)
        )

    def aggregate_products(products: Column) -> Column:
        num_crossings = F.size(F.filter(products, lambda product: product < 0))
        return F.struct(
            total(products).alias("products"), num_crossings.alias("crossings")
        )

    def aggregate_chunk(start: Column) -> Column:
        chunk = F.substring(symbols.cast("binary"), start, _CHUNK_SIZE + 1).cast(
            "string"
        )
        centred = F.transform(
            F.split(chunk, ""), lambda c: F.position(c, alphabet) - midpoint
        )
        return let(let(centred, multiply_adjacent), aggregate_products)

    return F.transform(
        F.sequence(F.lit(1), F.length(symbols), F.lit(_CHUNK_SIZE)), aggregate_chunk
    )


def _combine_p_values(*p_values: Column) -> Column:
    """Combine p-values using Fisher's method, with Brown's correction for dependent tests."""

    def survival_function(statistic: Column) -> Column:
        orders = range(_EFFECTIVE_TESTS - 1, 0, -1)
        return F.exp(-statistic) * reduce(
            lambda acc, k: 1 + acc * statistic / k, orders, 1
        )

    mean_log = sum(F.log(F.greatest(p, F.lit(_MIN_P_VALUE))) for p in p_values) / len(
        p_values
    )
    return let(-mean_log * _EFFECTIVE_TESTS, survival_function)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared survival function (Wilson-Hilferty cube-root transformation)."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _two_sided_p_value(z_score: Column) -> Column:
    return 2 * _normal_tail(F.abs(z_score))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal survival function (Abramowitz and Stegun, 26.2.16)."""

    def survival_function(z: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(z))
        tail_prob = (
            0.3989423
            * F.exp(-z * z / 2)
            * t
            * (0.4361836 + t * (0.9372980 * t - 0.1201676))
        )
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, survival_function)
