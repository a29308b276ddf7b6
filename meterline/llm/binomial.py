"""Exact binomial tail probabilities and confidence bounds."""

from math import exp, isqrt, lgamma, log, log1p

import numpy as np


def lower_tail(events: int, trials: int, rate: float) -> float:
    """Return the binomial CDF, P(X <= `events`). `events` must not exceed the expected value `rate * trials`."""
    if rate >= 1:
        return float(events >= trials)
    log_coefficient = (
        lgamma(trials + 1) - lgamma(events + 1) - lgamma(trials - events + 1)
    )
    largest_term = exp(
        log_coefficient + events * log(rate) + (trials - events) * log1p(-rate)
    )
    # Compute the terms by downward recurrence, omitting those below floating-point precision.
    counts = np.arange(events, max(events - 12 * isqrt(events) - 64, 0), -1)
    return largest_term * float(
        1 + np.cumprod(counts / (trials - counts + 1) * (1 - rate) / rate).sum()
    )


def upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound on the true rate at confidence `1 - alpha`. Requires `alpha` < 0.5."""
    if events >= trials:
        return 1.0
    low, high = events / trials, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if lower_tail(events, trials, mid) > alpha else (low, mid)
        )
    return high
