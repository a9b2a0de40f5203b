"""Secret detection and redaction using regex rules and randomness tests.

All logic uses built-in row-level expressions, so it needs no Python on the executors and no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.expressions import bind, find_matches_with_positions, prefix_scan
from fareline.llm.randomness import select_by_fdr, randomness_tests


class SecretRule(NamedTuple):
    """A regex rule whose capture group is reported as a secret if it has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_secrets(
    text: Column, false_discovery_rate: float = 0.05, min_random_length: int = 20
) -> Column:
    """Return an array of the secrets in a text, sorted by start offset and then by rule.

    Each secret has a ``kind``, ``start`` and ``end`` (in code points, end exclusive). Matches of the same rule never
    overlap, but matches of different kinds may. The kind ``random`` sorts after the rules and marks strings that look
    randomly generated. These also have an ``encoding`` and a ``doubt`` (local FDR), whose mean per text is at most
    ``false_discovery_rate``. Null or empty text returns an empty array.

    ``match_start`` is the start of the full match: the variable name for an assignment, otherwise ``start``.
    """
    if min_random_length < 2:
        raise ValueError("min_random_length must be at least 2")
    text = F.coalesce(text.cast("string"), F.lit(""))

    def to_sortable(
        match: Column, rule_index: int, kind: str, encoding: Column, local_fdr: Column
    ) -> Column:
        start = match["start"].alias("start")
        end = match["end"].alias("end")
        details = (
            encoding.alias("encoding"),
            local_fdr.alias("doubt"),
            match["match_start"].alias("match_start"),
        )
        secret = F.struct(F.lit(kind).alias("kind"), start, end, *details)
        return F.struct(
            start,
            F.lit(rule_index).alias("place"),
            local_fdr.alias("doubt"),
            secret.alias("secret"),
        )

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        matches = find_matches_with_positions(text, rule.pattern, rule.group)
        valid_matches = F.filter(
            matches, lambda match: match["end"] - match["start"] >= rule.min_length
        )
        null_fields = F.lit(None).cast("string"), F.lit(None).cast("double")
        return F.transform(
            valid_matches,
            lambda match: to_sortable(match, rule_index, rule.kind, *null_fields),
        )

    def score_token(match: Column) -> Column:
        scores = bind(F.btrim(match["value"], F.lit("=")), randomness_tests)
        return bind(
            scores,
            lambda stats: to_sortable(
                match, len(RULES), "random", stats["encoding"], stats["doubt"]
            ),
        )

    tokens = find_matches_with_positions(
        text,
        f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{min_random_length},}}={{0,6}}",
    )
    random_secrets = select_by_fdr(
        F.transform(tokens, score_token), false_discovery_rate
    )
    return F.sort_array(
        F.concat(*(apply_rule(i, rule) for i, rule in enumerate(RULES)), random_secrets)
    )["secret"]


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add or replace the ``secrets`` column with the secrets found in each text.

    The result depends only on the full ``text``, so null and duplicate ids have no effect. Empty input returns an
    empty DataFrame.
    """
    return docs.withColumn("secrets", find_secrets(F.col("text"), false_discovery_rate))


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``. Overlapping or adjacent secrets share a single marker.

    Texts without secrets, null texts and all other columns are unchanged. Rows are handled as in ``scan_secrets``.
    """
    text = F.col("text").cast("string")

    def redact(secrets: Column) -> Column:
        # UTF-32 allows constant-time indexing, whereas UTF-8 would be rescanned from the start for every substring.
        utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
        max_ends = prefix_scan(secrets["end"], F.greatest)
        masked = bind(
            utf32_text,
            lambda data: bind(
                max_ends, lambda ends: _mask_secrets(data, secrets, ends, marker)
            ),
        )
        return F.when(F.size(secrets) > 0, masked).otherwise(text)

    return docs.withColumn(
        "text", bind(find_secrets(text, false_discovery_rate), redact)
    )


def _mask_secrets(
    utf32_text: Column, secrets: Column, max_ends: Column, marker: str
) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        segment = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

    def mask_segment(secret: Column, i: Column) -> Column:
        prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
        return F.when(
            (i == 0) | (secret["start"] > prev_end),
            F.concat(slice_text(prev_end, secret["start"]), F.lit(marker)),
        )

    suffix = slice_text(
        F.element_at(max_ends, -1), F.shiftright(F.octet_length(utf32_text), 2)
    )
    return F.concat(F.array_join(F.transform(secrets, mask_segment), ""), suffix)
