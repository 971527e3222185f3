"""Column expressions for subsets of an item array. A subset is a bitmask in which bit i selects the i-th item."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, size

_UNROLLED_CHECKS = 8


def proper_subset_masks(items: str, start: str | None = None) -> Column:
    """Return the bitmasks of all non-empty proper subsets, or null for fewer than two items.

    If ``start`` (a 0-based index) is given, include only subsets that begin with the item at that index.
    """
    first_mask, step = (
        ("1L", "1L")
        if start is None
        else (f"shiftleft(1L, {start})", f"shiftleft(2L, {start})")
    )
    return expr(
        f"if(size({items}) > 1, sequence({first_mask}, shiftleft(1L, size({items})) - 2, {step}), null)"
    )


def select_by_mask(items: str, mask: str) -> Column:
    """Select the items whose bit is set in ``mask``, preserving order."""
    return expr(f"filter({items}, (item, place) -> bit_get({mask}, place) = 1)")


def leave_one_out_subsets(items: str) -> Column:
    """Return the subsets that omit exactly one item; the i-th subset omits the i-th item."""
    return expr(f"transform({items}, item -> array_remove({items}, item))")


def contains_all(items: str, subset: str, max_length: int) -> Column:
    """Check whether ``items`` contains every element of ``subset``, which has at most ``max_length`` elements.

    Checks for the first elements are unrolled. They stay in generated code, avoid allocations and short-circuit on
    the first miss, so they suit a join condition better than a set operation does.
    """
    indices = range(min(max_length, _UNROLLED_CHECKS))
    checks = [
        f"(size({subset}) <= {index} OR array_contains({items}, get({subset}, {index})))"
        for index in indices
    ]
    if max_length > _UNROLLED_CHECKS:
        checks.append(
            f"(size({subset}) <= {_UNROLLED_CHECKS} OR size(array_except({subset}, {items})) = 0)"
        )
    return expr(" AND ".join(checks) or "true")


def explode_if_min_size(items: Column, min_size: int) -> Column:
    """Return a generator expression that emits the array if it has at least ``min_size`` items, and no row otherwise.

    Use this instead of ``where`` on an expensive column: Catalyst pushes filters below the projection that computes
    the column, which evaluates it twice.
    """
    return explode(
        F.filter(array(items), lambda item_array: size(item_array) >= min_size)
    )
