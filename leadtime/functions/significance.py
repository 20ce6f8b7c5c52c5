"""Welch's t-test as column expressions, so it scales to tables with any number of experiments."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

_MAX_FRACTION_TERMS = 150
_GAMMA_SHIFT = 12


def welch_t(mean_a: Column, se_sq_a: Column, mean_b: Column, se_sq_b: Column) -> Column:
    """Return the t statistic from two means and their squared standard errors, or null if both errors are 0."""
    return try_divide(mean_a - mean_b, sqrt(se_sq_a + se_sq_b))


def welch_degrees_of_freedom(
    se_sq_a: Column, n_a: Column, se_sq_b: Column, n_b: Column
) -> Column:
    """Return the Welch-Satterthwaite degrees of freedom; null if both standard errors are 0 or a sample size is 1."""
    denominator = try_divide(se_sq_a * se_sq_a, n_a - 1) + try_divide(
        se_sq_b * se_sq_b, n_b - 1
    )
    return try_divide(F.pow(se_sq_a + se_sq_b, 2), denominator)


def student_t_tail(t: Column, dof: Column) -> Column:
    """Return the Student's t survival function P(T > t), with full relative accuracy in the far tail.

    The two-sided tail is the regularized incomplete beta function I_x(dof / 2, 1 / 2) at
    x = dof / (dof + t^2). Pass plain column references, since each argument is repeated many times.
    """
    a, b = dof / 2, lit(0.5)
    x = dof / (dof + t * t)
    one_minus_x = t * t / (dof + t * t)
    prefactor = (
        F.pow(x, a) * sqrt(one_minus_x) * _half_gamma_ratio(a) / math.sqrt(math.pi)
    )
    # The continued fraction converges quickly below this threshold; above it, use I_x(a, b) = 1 - I_(1-x)(b, a).
    two_sided_p = when(
        x < (a + 1) / (a + 2.5), prefactor / (a * _beta_continued_fraction(a, b, x))
    ).otherwise(1 - prefactor / (b * _beta_continued_fraction(b, a, one_minus_x)))
    return when(t >= 0, two_sided_p / 2).otherwise(1 - two_sided_p / 2)


def _beta_continued_fraction(a: Column, b: Column, x: Column) -> Column:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22) by backward recurrence."""

    def apply_term(acc: Column, m: Column) -> Column:
        base = a + m * 2
        odd = (a + m) * (a + b + m) * x / (base * (base + 1))
        even = (m + 1) * (b - m - 1) * x / ((base + 1) * (base + 2))
        return 1 - odd / (1 + even / acc)

    num_terms = least(ceil(sqrt(a + b) * 3 + 10), lit(_MAX_FRACTION_TERMS))
    return aggregate(sequence(num_terms, lit(0)), lit(1.0), apply_term)


def _half_gamma_ratio(a: Column) -> Column:
    """Compute Gamma(a + 1/2) / Gamma(a) using an asymptotic series at a shifted argument and downward recurrence."""
    z = a + _GAMMA_SHIFT
    z_ratio = sqrt(z) * exp(
        F.pow(z, -3) / 192
        - F.pow(z, -1) / 8
        - F.pow(z, -5) / 640
        + F.pow(z, -7) * 17 / 14336
    )
    steps = sequence(lit(0), lit(_GAMMA_SHIFT - 1))
    return aggregate(
        steps, z_ratio, lambda ratio, step: ratio * (a + step) / (a + step + 0.5)
    )
