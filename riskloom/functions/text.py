"""Normalisation of free-typed category text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical values of each category column.
LOCATIONS = ["Urban", "Suburban", "Rural"]
EMPLOYMENT_TYPES = ["Salaried", "Self-Employed", "Gig Worker", "Unemployed"]
BORROWER_TYPES = ["Thin File", "Traditional"]
LOAN_STATUSES = ["Approved", "Declined"]


def squeeze(col: Column) -> Column:
    """Lower-case text with leading and trailing white space (spaces, tabs, newlines) removed."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def canonical(col: Column, values: list[str]) -> Column:
    """Map text to the canonical value it equals ignoring case and outer white space; else NULL."""
    key = squeeze(col)
    expr = None
    for value in values:
        branch = key == F.lit(value.lower())
        expr = F.when(branch, F.lit(value)) if expr is None else expr.when(branch, F.lit(value))
    return expr.otherwise(F.lit(None).cast("string"))


def loan_status(col: Column) -> Column:
    """Approved / Declined / NULL from status text as typed upstream."""
    return canonical(col, LOAN_STATUSES)
