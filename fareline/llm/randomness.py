"""Statistical randomness tests for short strings, implemented as column expressions.

Each string is tested against the smallest known alphabet that contains its characters. Each test returns a z-score
that is approximately standard normal if the characters are uniform and independent, as they are in generated keys.

Passing the tests is not enough to classify a string as a secret, since short words pass them too. The scores are
compared against two alternative hypotheses: words and names, which shift each score by an amount that grows with
length, and patterns such as ``abcdef`` or ``aaaaaa``, which can produce arbitrary scores. The result is the local
false discovery rate, or local FDR (Efron, 2004).
"""

from __future__ import annotations

import re
from collections.abc import Callable
from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.llm.expressions import bind, prefix_scan


class Encoding(NamedTuple):
    """An alphabet, the prior probability that a long string in it is random, and its required character classes.

    ``clumping`` is the serial correlation in words and names, where adjacent characters tend to share a class.
    """

    name: str
    alphabet: str
    prior: float
    clumping: float = 0.0
    needs: tuple[str, ...] = ()


# Ordered by alphabet size, smallest first. The last entry is a fallback that matches every candidate.
ENCODINGS = (
    Encoding("decimal", DIGITS, 0.001),
    Encoding("hex", DIGITS + LOWER[:6], 0.9, needs=(DIGITS,)),
    Encoding("hex", DIGITS + UPPER[:6], 0.9, needs=(DIGITS,)),
    Encoding("letters", LOWER, 1e-6),
    Encoding("letters", UPPER, 1e-6),
    Encoding("base32", DIGITS[2:8] + UPPER, 0.9),
    Encoding("base36", DIGITS + LOWER, 0.5, 0.2),
    Encoding("base36", DIGITS + UPPER, 0.5, 0.2),
    Encoding("letters", UPPER + LOWER, 0.001, 0.3),
    Encoding("base62", DIGITS + UPPER + LOWER, 0.5, 0.3),
    Encoding("base64", "+/" + DIGITS + UPPER + LOWER, 0.5, 0.3, (DIGITS, UPPER, LOWER)),
    Encoding(
        "base64url", "-_" + DIGITS + UPPER + LOWER, 0.5, 0.3, (DIGITS, UPPER, LOWER)
    ),
    Encoding("other", "+/-_" + DIGITS + UPPER + LOWER, 1e-5, 0.3),
)

# Lower bounds on the index of coincidence of words: absolute, and as a multiple of that of random strings.
_WORD_COINCIDENCE = 0.05
_WORD_EXCESS = 1.7
# Prior odds of a pattern versus a random string, and the standard deviation of pattern scores.
_PATTERN_ODDS = 0.005
_PATTERN_SPREAD = 3.0


def randomness_tests(token: Column) -> Column:
    """Run the randomness tests on a string of two or more characters from letters, digits and ``+/-_``.

    Returns a struct with the ``encoding``, the ``uniformity``, ``runs`` and ``serial`` z-scores, and ``doubt``, the
    local FDR (the probability that the string is not random).
    """
    return bind(
        _infer_encoding(token), lambda encoding: _score_randomness(token, encoding)
    )


def select_by_fdr(candidates: Column, false_discovery_rate: float) -> Column:
    """Select the largest set of candidates whose mean ``doubt`` is within the target FDR (Sun and Cai, 2007).

    Candidates with ``doubt`` above 0.5 are excluded. The mean is the expected fraction of false positives, so
    bounding it for each document also bounds it for the corpus.
    """

    def take_within_fdr(ranked: Column) -> Column:
        prefix_sums = prefix_scan(ranked["doubt"], lambda acc, x: acc + x)
        within_fdr = F.filter(
            prefix_sums, lambda total, i: total <= (i + 1) * false_discovery_rate
        )
        return F.slice(ranked, 1, F.size(within_fdr))["candidate"]

    likely_random = F.filter(candidates, lambda x: x["doubt"] <= 0.5)
    keyed_by_fdr = F.transform(
        likely_random,
        lambda x: F.struct(x["doubt"].alias("doubt"), x.alias("candidate")),
    )
    return bind(F.sort_array(keyed_by_fdr), take_within_fdr)


def _infer_encoding(token: Column) -> Column:
    def match_encoding(encoding: Encoding) -> Column:
        lookaheads = "".join(f"(?=.*[{char_class}])" for char_class in encoding.needs)
        fields = [
            F.lit(getattr(encoding, name)).alias(name)
            for name in ("name", "alphabet", "prior", "clumping")
        ]
        return F.when(
            token.rlike(f"^{lookaheads}[{re.escape(encoding.alphabet)}]*$"),
            F.struct(*fields),
        )

    return F.coalesce(*map(match_encoding, ENCODINGS))


def _score_randomness(token: Column, encoding: Column) -> Column:
    alphabet = encoding["alphabet"]
    length = F.octet_length(token).cast("double")
    alphabet_size = F.octet_length(alphabet).cast("double")
    num_pairs = length - 1

    def to_z_score(chi_squared: Column) -> Column:
        """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transformation."""
        variance = 2 / (9 * (alphabet_size - 1))
        return (F.cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / F.sqrt(
            variance
        )

    def sum_by(values: Column, func: Callable[[Column], Column]) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + func(x))

    def multiply_adjacent(centred: Column) -> Column:
        return F.transform(
            F.slice(centred, 2, F.size(centred)),
            lambda value, i: value * F.get(centred, i),
        )

    def compute_scores(products: Column) -> Column:
        sum_squares = sum_by(
            F.split(alphabet, ""),
            lambda ch: F.pow(length - F.octet_length(F.replace(token, ch)), 2),
        )
        return F.struct(
            encoding["name"].alias("encoding"),
            to_z_score(sum_squares * alphabet_size / length - length).alias(
                "uniformity"
            ),
            # A negative product marks the end of a run within one half of the alphabet.
            (-sum_by(products, F.signum) / F.sqrt(num_pairs)).alias("runs"),
            (
                sum_by(products, lambda x: x)
                * 12
                / (alphabet_size**2 - 1)
                / F.sqrt(num_pairs)
            ).alias("serial"),
        )

    def add_local_fdr(scores: Column) -> Column:
        coincidence_ratio = F.greatest(
            alphabet_size * _WORD_COINCIDENCE, F.lit(_WORD_EXCESS)
        )
        shifts = {
            "uniformity": to_z_score(
                alphabet_size - 1 + num_pairs * (coincidence_ratio - 1)
            ),
            "runs": -encoding["clumping"] * F.sqrt(num_pairs),
            "serial": encoding["clumping"] * F.sqrt(num_pairs),
        }
        word_likelihood_ratio = F.exp(
            sum(shift * (scores[name] - shift / 2) for name, shift in shifts.items())
        )
        squared_norm = sum(scores[name] ** 2 for name in shifts)
        pattern_likelihood_ratio = F.exp(
            squared_norm * (1 - _PATTERN_SPREAD**-2) / 2
        ) / _PATTERN_SPREAD ** len(shifts)
        odds = (
            word_likelihood_ratio * (1 / encoding["prior"] - 1)
            + pattern_likelihood_ratio * _PATTERN_ODDS
        )
        return scores.withField("doubt", 1 - 1 / (1 + odds))

    centred = F.transform(
        F.split(token, ""), lambda ch: F.instr(alphabet, ch) - (alphabet_size + 1) / 2
    )
    return bind(bind(bind(centred, multiply_adjacent), compute_scores), add_local_fdr)
