"""SQL expressions that test whether a token is uniformly random over its encoding's alphabet."""

from __future__ import annotations

import math
from statistics import fmean, pstdev
from string import ascii_lowercase, ascii_uppercase, digits

from kiosklens.llm.spans import let

# Ordered by alphabet size; a token's encoding is the first that contains all of its characters.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "letters": ascii_lowercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# Approximate frequencies of a-z per 1,000 letters of English, French, German and Spanish text.
_LETTER_FREQUENCIES = (
    *(82, 14, 32, 45, 145, 14, 19, 31, 68, 4, 6, 45, 28),
    *(76, 61, 19, 6, 66, 74, 68, 41, 12, 11, 2, 8, 5),
)


def randomness_tests(token: str) -> str:
    """Build a struct of the token's ``encoding``, per-test p-values and combined ``p_value``.

    The null hypothesis of each test is that the characters are independent and uniform, so a small
    p-value is evidence of structure. P-values are combined with the Bonferroni correction, which is
    valid even though the tests are dependent. The token must have at least two characters, all
    from one encoding.
    """
    when_clauses = " ".join(
        f"WHEN btrim(_token, '{alphabet}') = '' THEN ('{name}' AS name, '{alphabet}' AS signs)"
        for name, alphabet in ENCODINGS.items()
    )
    return let(
        """named_struct(
            'encoding', _encoding.name, 'uniformity', _uniformity, 'runs', _runs, 'serial', _serial,
            'p_value', least(1D, 3 * least(_uniformity, _runs, _serial)))""",
        _token=token,
        _encoding=f"CASE {when_clauses} END",
        _n="double(length(_token))",
        _base="double(length(_encoding.signs))",
        # Each character's index in the alphabet, centred on zero.
        _values="transform(split(_token, ''), c -> instr(_encoding.signs, c) - (_base + 1) / 2)",
        _products="transform(slice(_values, 2, size(_values)), (v, i) -> v * _values[i])",
        _uniformity=_uniformity_test(),
        _runs=_runs_test(),
        _serial=_serial_test(),
    )


def language_test(letters: str) -> str:
    """Build a one-sided p-value for bias of lowercase ``letters`` towards natural language.

    Words are too short for the randomness tests to detect their structure. The null hypothesis is
    uniform letters, so the letter frequencies affect only the test's power, not how often it
    misclassifies a random token as a word.
    """
    log_freqs = [math.log(freq) for freq in _LETTER_FREQUENCIES]
    scores = ", ".join(
        f"{(x - fmean(log_freqs)) / pstdev(log_freqs)!r}D" for x in log_freqs
    )
    score = f"get(array({scores}), ascii(c) - {ord('a')})"
    total_score = f"aggregate(split({letters}, ''), 0D, (total, c) -> total + {score})"
    return normal_tail(f"{total_score} / sqrt(length({letters}))")


def normal_tail(z: str) -> str:
    """Approximate P(Z > z) for a standard normal Z within 1e-7 (Abramowitz and Stegun, 26.2.17)."""
    polynomial = "0D"
    for coefficient in (
        1.330274429,
        -1.821255978,
        1.781477937,
        -0.356563782,
        0.319381530,
    ):
        polynomial = f"_t * ({coefficient}D + {polynomial})"
    return let(
        "if(_z < 0, 1 - _tail, _tail)",
        _z=z,
        _t="1 / (1 + 0.2316419D * abs(_z))",
        _tail=f"exp(-_z * _z / 2) / sqrt(2 * pi()) * {polynomial}",
    )


def _uniformity_test() -> str:
    """Build Pearson's chi-squared test on character counts (Wilson-Hilferty approximation)."""
    count = "_n - length(replace(_token, c, ''))"
    sum_sq = f"aggregate(split(_encoding.signs, ''), 0D, (total, c) -> total + pow({count}, 2))"
    return let(
        normal_tail(
            "(cbrt(_chi_squared / (_base - 1)) - 1 + _variance) / sqrt(_variance)"
        ),
        _chi_squared=f"_base / _n * {sum_sq} - _n",
        _variance="2 / (9 * (_base - 1))",
    )


def _runs_test() -> str:
    """Build a runs test on the alphabet's two halves; each step ends a run with probability 1/2."""
    sign_changes = "size(filter(_products, product -> product < 0))"
    return "2 * " + normal_tail(f"abs(2 * {sign_changes} - (_n - 1)) / sqrt(_n - 1)")


def _serial_test() -> str:
    """Build a lag-1 serial correlation test using the alphabet's known mean and variance."""
    product_sum = "aggregate(_products, 0D, (total, product) -> total + product)"
    return "2 * " + normal_tail(
        f"abs({product_sum}) / ((_base * _base - 1) / 12 * sqrt(_n - 1))"
    )
