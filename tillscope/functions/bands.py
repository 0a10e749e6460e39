"""Buyer age bands."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Age-band labels with their inclusive (low, high) bounds; None means open-ended.
# The labels are the report's stored keys: "under 18", "18-24", ..., "65 and over".
AGE_BANDS = (
    ("18岁以下", None, 17),
    ("18-24岁", 18, 24),
    ("25-34岁", 25, 34),
    ("35-44岁", 35, 44),
    ("45-54岁", 45, 54),
    ("55-64岁", 55, 64),
    ("65岁以上", 65, None),
)


def age_band(age: Column) -> Column:
    """Band label of an age; impossible ages fall in the end bands and NULL stays NULL.

    Built as a ``when`` chain with no ``otherwise`` so that a NULL age never
    lands in a band.
    """
    expr = None
    for label, low, high in AGE_BANDS:
        cond = None
        if low is not None:
            cond = age >= low
        if high is not None:
            cond = (age <= high) if cond is None else (cond & (age <= high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
