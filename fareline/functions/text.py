"""Surrogate keys, payment labels and string normalization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for null values in a surrogate key. Stored trip IDs depend on this exact string.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

# Labels for the published payment codes, and the default for any other code.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
DEFAULT_PAYMENT_LABEL = "EMPTY"
CARD, CASH = 1, 2


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined with hyphens."""
    return F.expr(surrogate_key_sql(*columns))


def payment_label(column: str) -> Column:
    """Map an integer payment code column to its label. The result is never null."""
    return F.expr(payment_label_sql(column))


def surrogate_key_sql(*columns: str) -> str:
    """Build the SQL for ``surrogate_key``."""
    parts = ", ".join(
        f"coalesce(cast({column} AS string), '{NULL_KEY_PLACEHOLDER}')"
        for column in columns
    )
    return f"md5(concat_ws('-', {parts}))"


def payment_label_sql(column: str) -> str:
    """Build the SQL for ``payment_label``."""
    entries = ", ".join(f"{code}L, '{label}'" for code, label in PAYMENT_LABELS.items())
    return (
        f"coalesce(try_element_at(map({entries}), {column}), '{DEFAULT_PAYMENT_LABEL}')"
    )


def normalize_base_number(column: str) -> Column:
    """Trim spaces from a base licence number and uppercase its ASCII letters. Empty results become null."""
    return F.nullif(
        F.translate(F.trim(column), string.ascii_lowercase, string.ascii_uppercase),
        F.lit(""),
    )
