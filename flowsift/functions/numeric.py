"""Numeric expressions that treat null, NaN and infinity as missing values."""

from collections.abc import Iterable

from flowsift.functions.sql import array, number, quoted


def finite(x: str) -> str:
    """Cast ``x`` to double, returning null if it is NaN or infinite. Spark orders NaN above infinity."""
    return f"if(abs(double({x})) < double('inf'), double({x}), NULL)"


def measure(name: str) -> str:
    """Return column ``name`` as a double, with non-finite values replaced by null."""
    return finite(quoted(name))


def double_array(columns: Iterable[str]) -> str:
    """Combine the named columns into an array of doubles."""
    return (
        f"CAST({array(f'double({quoted(name)})' for name in columns)} AS array<double>)"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def percentage(numerator: str, denominator: str) -> str:
    """Return the result of :func:`safe_divide` as a percentage."""
    return safe_divide(f"100D * ({numerator})", denominator)


def clip(x: str, low: float, high: float) -> str:
    """Clip ``x`` to the bounds, preserving nulls."""
    low_sql, high_sql = number(low), number(high)
    return f"CASE WHEN {x} < {low_sql} THEN {low_sql} WHEN {x} > {high_sql} THEN {high_sql} ELSE {x} END"


def is_outside(x: str, low: float, high: float) -> str:
    """Return whether ``x`` is strictly outside the bounds; false for null."""
    return f"coalesce({x} < {number(low)} OR {x} > {number(high)}, false)"


def equal_width_bin(x: str, low: str, high: str, n_bins: int) -> str:
    """Return the zero-based bin index of ``x`` among ``n_bins`` equal-width bins.

    Values at or beyond the bounds go in the first or last bin. A zero-width range has a single bin.
    """
    position = f"least(greatest({n_bins} * ({x} - {low}) / ({high} - {low}), 0D), {n_bins - 1}D)"
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN {high} = {low} THEN 0 ELSE int({position}) END"


def argmax(values: str) -> str:
    """Return the zero-based index of an array's largest element, using the lowest index on ties."""
    return f"int(array_position({values}, array_max({values})) - 1)"
