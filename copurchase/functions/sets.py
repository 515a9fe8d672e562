"""Sets as sorted, distinct, null-free string arrays, usable as keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = ", "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_set(items: str | Column) -> Column:
    """Distinct non-null entries, sorted by byte order; null input gives []."""
    arr = F.coalesce(_col(items), F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))


def set_label(items: str | Column) -> Column:
    """A set written as text: entries joined by ``", "`` in array order."""
    return F.array_join(_col(items), LABEL_SEPARATOR)
