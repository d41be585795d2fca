"""Brute-force versions of operators, for checking the Spark forms on small inputs."""

from __future__ import annotations


def rsi_recurrence(closes: list[float], length: int = 14, method: str = "wilder") -> list[float | None]:
    """Plain step-by-step RSI recurrence for one series, for checking the window form on small inputs."""
    n = len(closes)
    out: list[float | None] = [None] * n
    if n < length:
        return out
    gains = [0.0] * n
    losses = [0.0] * n
    for t in range(1, n):
        d = closes[t] - closes[t - 1]
        gains[t] = max(d, 0.0)
        losses[t] = max(-d, 0.0)
    c = (length - 1) / length
    if method == "wilder":
        if n <= length:
            return out
        g = sum(gains[1 : length + 1]) / length
        lo = sum(losses[1 : length + 1]) / length
        start = length
        for t in range(start, n):
            if t > start:
                g = c * g + gains[t] / length
                lo = c * lo + losses[t] / length
            out[t] = None if g + lo == 0 else 100.0 * g / (g + lo)
        return out
    if method == "recursive":
        g, lo = gains[1], losses[1]
        for t in range(1, n):
            if t > 1:
                g = c * g + gains[t] / length
                lo = c * lo + losses[t] / length
            out[t] = None if g + lo == 0 else 100.0 * g / (g + lo)
        return out
    if method == "adjusted":
        num_g = num_l = 0.0
        for t in range(1, n):
            num_g = c * num_g + gains[t]
            num_l = c * num_l + losses[t]
            if t >= length:
                out[t] = None if num_g + num_l == 0 else 100.0 * num_g / (num_g + num_l)
        return out
    raise ValueError(method)
