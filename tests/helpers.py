"""Small helpers shared by the tests."""

import math


def key_of(value):
    return (value is None, str(value))


def rows(df):
    """Collected rows as tuples, in a stable sorted order."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(key_of(v) for v in t))


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def same_rows(got, want, tol=1e-9):
    """Multiset equality of two row lists, floats compared with a tolerance."""
    got = sorted(got, key=lambda t: tuple(key_of(v) for v in t))
    want = sorted(want, key=lambda t: tuple(key_of(v) for v in t))
    if len(got) != len(want):
        return False
    return all(len(g) == len(w) and all(close(x, y, tol) for x, y in zip(g, w)) for g, w in zip(got, want))
