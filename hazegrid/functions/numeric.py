"""Rounding, clamping, binning and array literals."""

import json
from collections.abc import Sequence
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    from_json,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from hazegrid.functions.missing import as_column


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimal places as NumPy does: scale, round half to even, then scale back.

    Spark's ``round`` and ``bround`` use the decimal string representation and would shift some grid lines.
    """
    scale = 10.0**digits
    return rint(as_column(value) * scale) / scale


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(100.0 * part, total)


def clamp(
    value: Column | str, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def bin_by_edges(
    value: Column | str,
    edges: Sequence[float],
    labels: Sequence | None = None,
    closed: Literal["left", "right"] = "left",
) -> Column:
    """Return the value's bin label (the zero-based bin index by default), or null if it is outside all bins."""
    if closed not in ("left", "right"):
        raise ValueError(
            f"bins are closed on the 'left' or the 'right', not {closed!r}"
        )
    value = as_column(value)
    case_expr = F
    for label, (low, high) in zip(
        labels or range(len(edges) - 1), pairwise(edges), strict=True
    ):
        in_bin = (
            (value >= low) & (value < high)
            if closed == "left"
            else (value > low) & (value <= high)
        )
        case_expr = case_expr.when(in_bin, label)
    return case_expr


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array from a single JSON literal to avoid one Py4J call per element."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
