"""Sample the table count of each dish in a Pitman-Yor Chinese restaurant process.

Samples follow the Gibbs conditional for any customer count. Only the computation of the generalised Stirling
numbers differs: small counts use a lookup table, and large ones use a contour integral with constant cost.
"""

import math

import numpy as np

MAX_TABULATED_CUSTOMERS = 128
BISECTION_STEPS = 40
# This number and spacing of quadrature points make the contour integral accurate to about nine digits.
CONTOUR_POINTS, CONTOUR_STEP = 56, 0.08
DISH_BATCH_SIZE = 4096


def log_stirling(discount: float, size: int) -> np.ndarray:
    """Tabulate the logs of the generalised Stirling numbers S(c, t), the total weight of seating c customers at t tables."""
    lookup = np.full((size + 1, size + 1), -np.inf)
    lookup[0, 0] = 0
    for c in range(size):
        tables = np.arange(1, c + 1)
        lookup[c + 1, 1:] = lookup[c, :-1]
        lookup[c + 1, tables] = np.logaddexp(
            lookup[c + 1, tables], lookup[c, tables] + np.log(c - discount * tables)
        )
    return lookup


def integrated_stirling(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute log(S(c, t) / (c - 1)!) and S(c, t + 1) / S(c, t) for c above ``MAX_TABULATED_CUSTOMERS``.

    With h = (1 - (1 - z) ** discount) / discount, S(c, t) * (t - 1)! / (c - 1)! is the coefficient of z ** (c - 1) in
    h ** (t - 1) * (1 - z) ** (discount - 1). It is evaluated as a Cauchy integral over s = -log(z). The contour is a
    hyperbola that passes near the saddle point while avoiding z = 1, on which the trapezoidal rule converges
    geometrically (Weideman and Trefethen, 2007). If the peak is too wide, the full circle is used instead.
    """
    n, k = customers - 1.0, tables - 1.0

    def log_integrand(
        s: np.ndarray, n: np.ndarray, k: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        log_one_minus_z = np.log(-np.expm1(-s))
        is_large = s.real > 1
        log_one_minus_z[is_large] = -2 * np.arctanh(1 / (2 * np.exp(s[is_large]) - 1))
        h = -np.expm1(discount * log_one_minus_z) / discount
        return n * s + k * np.log(h) + (discount - 1) * log_one_minus_z, h

    def expected_customers(s: np.ndarray) -> np.ndarray:
        # The constant keeps the contour several widths away from the singularity at z = 1.
        return (
            5 + k * discount / np.expm1(-discount * np.log(-np.expm1(-s)))
        ) / np.expm1(s)

    centre = _solve_by_bisection(expected_customers, customers)
    width = np.sqrt(
        0.02
        * centre
        / (expected_customers(0.99 * centre) - expected_customers(1.01 * centre))
    )[:, None]
    is_narrow = width < 0.2
    nodes = np.arange(CONTOUR_POINTS) + 0.5
    sinh = np.sinh(CONTOUR_STEP * nodes)
    cosh = np.cosh(CONTOUR_STEP * nodes)
    arc = np.pi / CONTOUR_POINTS
    offset = np.where(
        is_narrow, 2 * width * (1j * sinh - 0.6 * (cosh - 1)), 1j * arc * nodes
    )
    step = np.where(is_narrow, 2 * width * CONTOUR_STEP * (cosh + 0.6j * sinh), arc) * (
        offset.imag < np.pi
    )
    log_peak, _ = log_integrand(centre, n, k)
    log_values, h = log_integrand(
        centre[:, None] + offset * (offset.imag < np.pi), n[:, None], k[:, None]
    )
    terms = np.exp(log_values - log_peak[:, None]) * step
    total = terms.real.sum(axis=1)
    log_factorials = np.fromiter(map(math.lgamma, tables.tolist()), float)
    return (
        log_peak + np.log(total / np.pi) - log_factorials,
        (terms * h).real.sum(axis=1) / total / tables,
    )


def sample_table_counts(
    customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a table count t for each dish with probability proportional to S(customers, t) * weight ** t."""
    tables = np.minimum(customers, 1)
    log_weight = np.log(np.maximum(weight, 1e-300))
    stirling = log_stirling(discount, MAX_TABULATED_CUSTOMERS)
    capped = np.minimum(customers, MAX_TABULATED_CUSTOMERS + 1).astype(np.uint8)
    dishes_by_size = np.split(
        np.argsort(capped, kind="stable"), np.cumsum(np.bincount(capped))[:-1]
    )
    for size, dishes in enumerate(dishes_by_size[2:], 2):
        if size > MAX_TABULATED_CUSTOMERS:
            for batch in np.array_split(dishes, 1 + len(dishes) // DISH_BATCH_SIZE):
                tables[batch] = _rejection_sample(
                    customers[batch].astype(float), log_weight[batch], discount, rng
                )
        elif len(dishes):
            log_probs = (
                stirling[size, 1 : size + 1, None]
                + np.arange(size)[:, None] * log_weight[dishes]
            )
            cum_weights = np.cumsum(np.exp(log_probs - log_probs.max(axis=0)), axis=0)
            tables[dishes] += (
                cum_weights < rng.random(len(dishes)) * cum_weights[-1]
            ).sum(axis=0)
    return tables


def _rejection_sample(
    customers: np.ndarray,
    log_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
):
    """Sample table counts by rejection sampling with a piecewise geometric envelope.

    The log probability is concave in t, so the line through any two adjacent values is an upper bound. One line
    on each side of the mean gives two geometric proposals, with an acceptance rate of about 75%.
    """

    def log_prob(
        dishes: np.ndarray, tables: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        log_values, ratio = integrated_stirling(customers[dishes], tables, discount)
        return log_values + tables * log_weight[dishes], ratio

    pending, (mean, std) = np.arange(len(customers)), _approximate_moments(
        customers, np.exp(log_weight), discount
    )
    anchors = np.clip(np.floor([mean - std, mean + std]), 1, customers - 1)
    anchor_log_prob, ratio = np.swapaxes(
        [log_prob(pending, anchor) for anchor in anchors], 0, 1
    )
    slope = np.log(ratio) + log_weight
    split = np.clip(np.floor(mean), 1, customers - 1)
    lower = np.array([np.ones_like(split), split + 1])
    upper = np.array([split, customers])
    mode = np.where(slope > 0, upper, lower)
    decay = np.maximum(np.abs(slope), 1e-200)
    interval_mass = -np.expm1(-decay * (upper - lower + 1))
    log_mass = (
        anchor_log_prob
        + slope * (mode - anchors)
        + np.log(interval_mass / -np.expm1(-decay))
    )

    samples = np.empty_like(customers)
    while len(pending):
        idx = (
            np.argmax(
                log_mass[:, pending] + rng.gumbel(size=(2, len(pending))), axis=0
            ),
            pending,
        )
        steps = np.floor(
            -np.log1p(-rng.random(len(pending)) * interval_mass[idx]) / decay[idx]
        )
        samples[pending] = tables = np.clip(
            mode[idx] + np.where(slope[idx] > 0, -steps, steps), lower[idx], upper[idx]
        )
        envelope_gap = (
            anchor_log_prob[idx]
            + slope[idx] * (tables - anchors[idx])
            - log_prob(pending, tables)[0]
        )
        pending = pending[rng.exponential(size=len(pending)) < envelope_gap]
    return samples


def _approximate_moments(
    customers: np.ndarray, weight: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the table count's mean and standard deviation. These position the proposals and affect only speed."""

    def extra_table_customers(s: np.ndarray) -> np.ndarray:
        return weight * (-np.expm1(-s)) ** discount / np.expm1(s)

    def expected_other_customers(s: np.ndarray) -> np.ndarray:
        return extra_table_customers(s) + (1 - discount) / np.expm1(s)

    s = _solve_by_bisection(expected_other_customers, customers - 1)
    extra_tables = -weight * np.expm1(discount * np.log1p(-np.exp(-s))) / discount
    variance = (
        extra_table_customers(s) * (1 - discount * np.exp(-s))
        + (1 - discount) / np.expm1(s)
    ) / -np.expm1(-s)
    return 1 + extra_tables, np.sqrt(
        np.maximum(extra_tables - extra_table_customers(s) ** 2 / variance, 0) + 0.5
    )


def _solve_by_bisection(decreasing_fn, target: np.ndarray) -> np.ndarray:
    """Solve ``decreasing_fn(x) == target`` elementwise for positive x by bisection in log space."""
    low = np.full(len(target), -36.0)
    high = np.full(len(target), 3.4)
    for _ in range(BISECTION_STEPS):
        mid = (low + high) / 2
        is_above = decreasing_fn(np.exp(mid)) > target
        low = np.where(is_above, mid, low)
        high = np.where(is_above, high, mid)
    return np.exp(mid)
