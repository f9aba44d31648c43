"""Text folding and vocabulary lookup."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: Column | str) -> Column:
    """True when the value is NULL or consists only of space characters.

    Only the space character counts; a tab or line break is content.
    """
    return F.trim(F.coalesce(_col(c), F.lit(""))) == ""


def fold_upper(c: Column | str) -> Column:
    """Trim spaces and upper-case; NULL becomes the empty text."""
    return F.upper(F.trim(F.coalesce(_col(c), F.lit(""))))


def fold_lower(c: Column | str) -> Column:
    """Trim spaces and lower-case; NULL becomes the empty text."""
    return F.lower(F.trim(F.coalesce(_col(c), F.lit(""))))


def lookup_label(folded: Column, vocab: Mapping[str, str], default: str | None) -> Column:
    """Map an already folded value through a small literal vocabulary.

    Compiled to one CASE expression, so the lookup costs no join and no
    shuffle; the vocabulary is a handful of literals in the plan.
    """
    expr = None
    for spelling, label in vocab.items():
        expr = F.when(folded == F.lit(spelling), F.lit(label)) if expr is None else expr.when(
            folded == F.lit(spelling), F.lit(label)
        )
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def trim_to_null(c: Column | str) -> Column:
    """Trim spaces; empty text becomes NULL.  Case and inner text are kept."""
    return F.nullif(F.trim(_col(c)), F.lit(""))
