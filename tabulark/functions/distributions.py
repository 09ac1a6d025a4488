"""Pure-Python p-value calculations, intended for the small result sets of statistical tests."""

from __future__ import annotations

import itertools
import math

MIN_P_VALUE = 1e-100


def f_test_p_value(statistic: float, dof_between: float, dof_within: float) -> float:
    """Return the upper-tail probability of the F distribution, or 0 if it is below ``MIN_P_VALUE``."""
    if statistic <= 0:
        return 1.0
    if math.isinf(statistic):
        return 0.0
    a = dof_within / 2
    b = dof_between / 2
    odds = dof_between * statistic / dof_within
    if 1 / (1 + odds) < (a + 1) / (a + b + 2):
        p_value = _incomplete_beta(a, b, odds)
    else:
        p_value = 1 - _incomplete_beta(b, a, 1 / odds)
    return p_value if p_value >= MIN_P_VALUE else 0.0


def t_test_p_value(statistic: float, dof: float) -> float:
    """Return the two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    return f_test_p_value(statistic * statistic, 1, dof)


def _incomplete_beta(a: float, b: float, odds: float) -> float:
    """Evaluate the regularized incomplete beta function at ``1 / (1 + odds)`` by continued fraction (DLMF 8.17.22)."""
    x = 1 / (1 + odds)
    fraction = 1.0
    numerator_ratio = 1.0
    denominator_ratio = 0.0
    for index in itertools.count(1):
        m = index // 2
        term = (
            x
            * (-(a + m) * (a + b + m) if index % 2 else m * (b - m))
            / ((a + index - 1) * (a + index))
        )
        numerator_ratio = (1 + term / numerator_ratio) or 1e-300
        denominator_ratio = 1 / ((1 + term * denominator_ratio) or 1e-300)
        fraction *= numerator_ratio * denominator_ratio
        if index % 2 and not abs(numerator_ratio * denominator_ratio - 1) > 1e-14:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(-a * math.log1p(odds) - b * math.log1p(1 / odds) - log_beta) / (
        a * fraction
    )
