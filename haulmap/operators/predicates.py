"""Exact orientation and in-circle predicates for arrays of points encoded as complex numbers.

The floating-point result is used when it exceeds the error bound. The few remaining cases, such as
collinear or cocircular points, fall back to arbitrary-precision integer arithmetic.
"""

import numpy as np

# A conservative bound on either determinant's rounding error, relative to the sum of its terms' magnitudes.
_RELATIVE_ERROR = 1e-14


def orientation(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return 1 where ``a, b, c`` are counter-clockwise, -1 where clockwise and 0 where collinear."""
    return _sign(_orientation_terms, a, b, c)


def in_circle(
    point: np.ndarray, a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> np.ndarray:
    """Return 1 where ``point`` is inside, 0 on and -1 outside the circumcircle of counter-clockwise ``a, b, c``."""
    return _sign(_in_circle_terms, point, a, b, c)


def _orientation_terms(a, b):
    return [a[0] * b[1], -a[1] * b[0]]


def _in_circle_terms(a, b, c):
    terms = []
    for point, *others in ((a, b, c), (b, c, a), (c, a, b)):
        squared_norm = point[0] * point[0] + point[1] * point[1]
        terms += [squared_norm * term for term in _orientation_terms(*others)]
    return terms


def _sign(terms_fn, origin: np.ndarray, *points: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        terms = terms_fn(
            *((point.real - origin.real, point.imag - origin.imag) for point in points)
        )
        determinant = sum(terms)
        uncertain = ~(
            np.abs(determinant)
            > _RELATIVE_ERROR * sum(map(np.abs, terms)) + np.finfo(float).tiny
        )
    if uncertain.any():
        mantissa, exponent = np.frexp(
            [(p.real[uncertain], p.imag[uncertain]) for p in (origin, *points)]
        )
        int_mantissa = np.ldexp(mantissa, 53).astype(np.int64).astype(object)
        int_coords = int_mantissa << (exponent - exponent.min(axis=(0, 1))).astype(
            object
        )
        determinant[uncertain] = np.sign(
            sum(terms_fn(*(int_coords[1:] - int_coords[0])))
        )
    return np.sign(determinant)
