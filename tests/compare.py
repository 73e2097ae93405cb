"""Order-insensitive comparison of Spark rows with expected rows."""

import datetime as dt
import math


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(actual, expected, digits=6):
    a = normalise(actual, digits)
    b = normalise(expected, digits)
    if a != b:
        only_a = [r for r in a if r not in b][:3]
        only_b = [r for r in b if r not in a][:3]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in actual: {only_a}; only expected: {only_b}"
        )
