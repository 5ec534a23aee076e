"""Expressions over a time series stored as an array ordered by year. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _first_non_null_position(values: str) -> str:
    """Return the 1-based position of the first non-null element, or 0 if there is none."""
    return f"int(array_position(transform({values}, other -> other IS NOT NULL), true))"


def _sum(values: str) -> str:
    return f"aggregate({values}, 0D, (total, term) -> total + term)"


def fill_linearly(values: str) -> Column:
    """Fill nulls by linear interpolation, by position, between the nearest non-null values.

    Leading and trailing nulls take the nearest non-null value, and an all-null series is unchanged.
    Halving the values first is exact and prevents overflow when subtracting very large values.
    """
    gaps = f"""transform({values}, (value, i) -> CASE WHEN value IS NULL THEN struct(
        {_first_non_null_position(f"reverse(slice({values}, 1, i))")} AS behind,
        {_first_non_null_position(f"slice({values}, i + 2, size({values}))")} AS ahead) END)"""
    prev_value = f"{values}[i - gap.behind]"
    next_value = f"{values}[i + gap.ahead]"
    half_step = f"({next_value} / 2 - {prev_value} / 2) / (gap.behind + gap.ahead)"
    return expr(f"""transform({gaps}, (gap, i) -> CASE
        WHEN gap IS NULL THEN {values}[i]
        WHEN gap.behind = 0 THEN {next_value}
        WHEN gap.ahead = 0 THEN {prev_value}
        ELSE 2 * ({prev_value} / 2 + {half_step} * gap.behind) END)""")


def longest_gap(values: str) -> Column:
    """Return the length of the longest run of consecutive nulls."""
    return expr(
        f"""aggregate({values}, struct(0 AS run, 0 AS longest), (seen, value) -> CASE
        WHEN value IS NULL THEN struct(seen.run + 1 AS run,
                                       greatest(seen.longest, seen.run + 1) AS longest)
        ELSE struct(0 AS run, seen.longest AS longest) END).longest"""
    )


def rmse(actual: str, predicted: str) -> Column:
    """Compute the root mean squared error between two arrays, using ``hypot`` to avoid overflow."""
    errors = f"zip_with({actual}, {predicted}, (a, p) -> a - p)"
    l2_norm = f"aggregate({errors}, 0D, (total, error) -> hypot(total, error))"
    return expr(f"{l2_norm} / sqrt(array_size({actual}))")


def extrapolate_trend(
    years: str, values: str, future_years: str, floor: str = "NULL"
) -> Column:
    """Fit a least-squares line over two or more calendar years and predict each future year.

    Years and values are offset by their first element to avoid catastrophic cancellation.
    `floor` is a SQL expression for the lower bound on predictions.
    """
    n = f"size({years})"
    dx = f"double(x - {years}[0])"
    dy = f"(y - {values}[0])"
    terms = {"x": dx, "y": dy, "xx": f"{dx} * {dx}", "xy": f"{dx} * {dy}"}
    sums = ", ".join(
        f"{_sum(f'zip_with({years}, {values}, (x, y) -> {term})')} AS {name}"
        for name, term in terms.items()
    )
    slope = f"({n} * s.xy - s.x * s.y) / ({n} * s.xx - s.x * s.x)"
    fitted = (
        f"greatest({values}[0] + s.y / {n} + {slope} * ({dx} - s.x / {n}), {floor})"
    )
    predictions = f"transform({future_years}, x -> {fitted})"
    return expr(f"transform(array(struct({sums})), s -> {predictions})[0]")
