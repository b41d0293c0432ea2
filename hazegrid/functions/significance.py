"""Significance testing for Pearson correlation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    exp,
    least,
    lit,
    log1p,
    sequence,
    sin,
    sqrt,
    when,
)

from hazegrid.functions.missing import fill_null

_QUADRATURE_PANELS = 1000
# Two-point Gauss-Legendre quadrature nodes on the unit interval.
_QUADRATURE_NODES = (0.5 - 0.5 / math.sqrt(3), 0.5 + 0.5 / math.sqrt(3))
# Cutoff in standard deviations, beyond which the density has decayed by more than twenty orders of magnitude.
_INTEGRATION_CUTOFF = 12.0


def _tail_integral(start: Column, dof: Column) -> Column:
    """Numerically integrate ``cos(angle) ** (dof - 1)`` from ``start`` to pi/2, for ``dof`` degrees of freedom."""
    step = (
        least(math.pi / 2 - start, _INTEGRATION_CUTOFF / sqrt(dof)) / _QUADRATURE_PANELS
    )

    def add_panel(acc: Column, panel: Column) -> Column:
        for node in _QUADRATURE_NODES:
            log_cosine = log1p(-F.pow(sin(start + (panel + node) * step), 2)) / 2
            acc = acc + fill_null(exp((dof - 1) * log_cosine), 0.0)
        return acc

    return (
        aggregate(sequence(lit(0), lit(_QUADRATURE_PANELS - 1)), lit(0.0), add_panel)
        * step
        / 2
    )


def correlation_p_value(r: Column, n_pairs: Column) -> Column:
    """Compute the two-sided Student's t-test p-value for Pearson's ``r``. Intended for aggregated rows.

    Under the null hypothesis of no correlation, the density of ``asin(r)`` is proportional to a power of its cosine.
    Taking the ratio of two integrals avoids the gamma function and stays accurate for billions of pairs.
    """
    dof = n_pairs - 2
    p_value = _tail_integral(asin(F.abs(r)), dof) / _tail_integral(lit(0.0), dof)
    return when(r.isNotNull() & (dof > 0), p_value)
