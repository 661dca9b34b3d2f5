"""Spark SQL expression builders for arithmetic on ``array<double>`` values.

The forecasting formulas nest many small array operations. SQL strings keep them readable and need
only one JVM call. Sums are evaluated in array order, so they do not depend on partitioning.
"""

from __future__ import annotations


def total(values: str) -> str:
    """Build SQL for the sum of an array."""
    return f"aggregate({values}, 0D, (subtotal, term) -> subtotal + term)"


def mean(values: str) -> str:
    """Build SQL for the mean of an array, which is null if the array is empty."""
    return f"try_divide({total(values)}, size({values}))"


def dot(left: str, right: str) -> str:
    """Build SQL for the dot product over the length of the shorter array."""
    return total(f"zip_with({left}, {right}, (l, r) -> coalesce(l * r, 0D))")


def drop_first(values: str, count: int | str) -> str:
    """Build SQL that drops the first ``count`` elements."""
    return f"slice({values}, {count} + 1, size({values}))"


def drop_last(values: str, count: int | str) -> str:
    """Build SQL that drops the last ``count`` elements."""
    return f"slice({values}, 1, greatest(size({values}) - {count}, 0))"


def take_last(values: str, count: int | str) -> str:
    """Build SQL for the last ``count`` elements, or the whole array if it is shorter."""
    return f"slice({values}, greatest(size({values}) - {count}, 0) + 1, {count})"


def differences(values: str) -> str:
    """Build SQL for the first differences of an array."""
    return f"zip_with({drop_first(values, 1)}, {drop_last(values, 1)}, (l, r) -> l - r)"


def running_total(values: str, start: str) -> str:
    """Build SQL for the cumulative sum offset by ``start``, the inverse of ``differences``."""
    return f"""aggregate({values}, array({start}),
        (sums, term) -> array_append(sums, element_at(sums, -1) + term),
        sums -> {drop_first("sums", 1)})"""


def transform_steps(num_steps: int, expr: str) -> str:
    """Build SQL for an array of ``expr`` evaluated at each ``step`` from 1 to ``num_steps``."""
    return f"transform(sequence(1, {num_steps}), step -> {expr})"


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let bindings. Each is evaluated once and may reference earlier bindings."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
