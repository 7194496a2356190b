"""Statistical tests for whether a token is a uniformly random string, implemented as column expressions.

Keys are sampled uniformly from the alphabet of some encoding. Words, identifiers and counters are not: they favour
certain symbols or character classes, stay in one part of the alphabet, or show serial correlation.
"""

import math
import string
from collections import Counter

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringwatch.llm.expressions import array_sum, bind_once

# Alphabet and token regex per encoding, smallest alphabet first. Single-case tokens are normalized to upper case.
ENCODINGS = {
    "hex": (string.digits + "ABCDEF", "[0-9a-f]+|[0-9A-F]+"),
    "base32": ("234567" + string.ascii_uppercase, "(?=.*[2-7])([2-7a-z]+|[2-7A-Z]+)"),
    "base36": (
        string.digits + string.ascii_uppercase,
        "(?=.*[0-9])([0-9a-z]+|[0-9A-Z]+)",
    ),
    "base62": (
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        "[0-9A-Za-z]+",
    ),
    "base64": (
        "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
        ".*",
    ),
}


def infer_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet that matches ``token``."""
    return F.coalesce(
        *[
            F.when(token.rlike(f"^(?:{pattern})=*$"), name)
            for name, (_, pattern) in ENCODINGS.items()
        ]
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of four p-values under the null hypothesis that ``token`` is uniformly random in ``encoding``.

    ``symbols`` and ``kinds`` are chi-squared goodness-of-fit tests over individual symbols and over character classes
    (non-letters, vowels, and consonants of each case). ``runs`` is a runs test around the alphabet's midpoint, and
    ``serial`` tests the lag-1 autocorrelation.
    """

    def run_tests(spec: Column) -> Column:
        alphabet_size = F.size(spec.kinds)
        normalized = F.translate(
            F.when(alphabet_size <= 36, F.upper(token)).otherwise(token), "-_=", "+/"
        )
        return bind_once(
            F.transform(
                F.split(normalized, ""),
                lambda symbol: F.position(symbol, spec.alphabet) - 1,
            ),
            lambda values: F.struct(
                _chi_squared_p_value(
                    values, F.array_repeat(1 / alphabet_size, alphabet_size)
                ).alias("symbols"),
                bind_once(
                    F.transform(values, lambda value: spec.kinds[value]),
                    lambda char_classes: _chi_squared_p_value(
                        char_classes, spec.kind_shares
                    ),
                ).alias("kinds"),
                _runs(values, alphabet_size).alias("runs"),
                _serial_correlation_p_value(values, alphabet_size).alias("serial"),
            ),
        )

    specs = [
        F.when(encoding == name, _alphabet_struct(alphabet))
        for name, (alphabet, _) in ENCODINGS.items()
    ]
    return bind_once(F.coalesce(*specs), run_tests)


def combined_p_value(p_values: Column) -> Column:
    """Combine the :func:`run_randomness_tests` p-values by Bonferroni correction, which does not assume independence."""
    return bind_once(
        p_values,
        lambda p: F.least(
            4 * F.least(p.symbols, p.kinds, p.runs, p.serial), F.lit(1.0)
        ),
    )


def _alphabet_struct(alphabet: str) -> Column:
    char_classes = [
        0 if not s.isalpha() else 1 if s in "AEIOUaeiou" else 2 if s.isupper() else 3
        for s in alphabet
    ]
    class_probs = [
        count / len(alphabet) for _, count in sorted(Counter(char_classes).items())
    ]
    return F.expr(
        f"named_struct('alphabet', '{alphabet}', 'kinds', array({', '.join(map(str, char_classes))}), "
        f"'kind_shares', array({', '.join(f'{prob}D' for prob in class_probs)}))"
    )


def _chi_squared_p_value(values: Column, probs: Column) -> Column:
    """Return the goodness-of-fit p-value of ``values`` against ``probs``, using the Wilson-Hilferty approximation."""

    def term(prob: Column, category: Column) -> Column:
        expected = prob * F.size(values)
        return (
            F.pow(
                F.size(F.filter(values, lambda value: value == category)) - expected, 2
            )
            / expected
        )

    dof = F.size(probs) - 1
    variance = 2 / (9 * dof)
    return _normal_upper_tail(
        (F.cbrt(array_sum(F.transform(probs, term)) / dof) - 1 + variance)
        / F.sqrt(variance)
    )


def _runs(values: Column, n_symbols: Column) -> Column:
    return _lag_one_p_value(
        F.transform(
            values, lambda value: F.when(2 * value < n_symbols, -1.0).otherwise(1.0)
        )
    )


def _serial_correlation_p_value(values: Column, n_symbols: Column) -> Column:
    return _lag_one_p_value(
        F.transform(
            values,
            lambda x: (x - (n_symbols - 1) / 2)
            / F.sqrt((n_symbols * n_symbols - 1) / 12),
        )
    )


def _lag_one_p_value(standardised: Column) -> Column:
    """Return the two-sided p-value of the lag-1 autocorrelation. For +/-1 values, this is equivalent to a runs test."""

    def compute_p_value(scores: Column) -> Column:
        products = F.transform(
            scores, lambda score, i: F.when(i > 0, score * scores[i - 1]).otherwise(0.0)
        )
        return 2 * _normal_upper_tail(
            F.abs(array_sum(products)) / F.sqrt(F.size(scores) - 1)
        )

    return bind_once(standardised, compute_p_value)


def _normal_upper_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper tail with the Borjesson-Sundberg formula, within 0.3% for any z-score."""

    def upper_tail(z: Column) -> Column:
        abs_tail = (
            F.exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z >= 0, abs_tail).otherwise(1 - abs_tail)

    return bind_once(z_score, upper_tail)
