"""Exceptions that jobs raise or recover from, and error handling helpers."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError)


class ReconciliationError(RuntimeError):
    """Raised when a job's output fails a reconciliation check."""


def require_equal(description: str, *, expected: object, found: object) -> None:
    """Raise ``ReconciliationError`` if ``found`` differs from ``expected``."""
    if expected != found:
        raise ReconciliationError(f"{description}: expected {expected}, found {found}")


def first_line(error: Exception) -> str:
    """Return the first line of an error message, omitting the stack trace and query plan."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def get_file_error_message(error: Exception) -> str | None:
    """Return Spark's error message for an unreadable input file, or None for cluster or job errors."""
    match = re.search(
        r"\[(FAILED_READ_FILE|PARQUET_TYPE_ILLEGAL|CANNOT_MERGE_SCHEMAS).*", str(error)
    )
    return match and match[0]
