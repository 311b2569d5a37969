"""Helpers for array columns that operate within a single row.

A payload holds a whole day or night, so most of its aggregation needs no other row. Aggregating within
the row means the first shuffle carries a few summary values per payload instead of its samples or raw body.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    A plain column expression is re-evaluated wherever it is used, and once per element inside a lambda.
    Aggregating an empty array passes the initial value to the finish function without copying it.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: func(acc))


def optimization_barrier(value: Column) -> Column:
    """Wrap `value` so that selecting it computes it exactly once, at this point in the query plan.

    The optimizer would otherwise inline an expensive expression into downstream filters, or move it into an
    aggregate whose sort then has to carry its whole input. It does neither with a generator.
    """
    return F.explode(F.array(value))


def struct_of(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def coalesce_to_empty(items: Column) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(items, F.array())


def total(values: Column, sql_type: str) -> Column:
    """Sum an array as `sql_type`. As in SQL, nulls are skipped and an empty or all-null array sums to null."""
    return F.aggregate(
        values,
        F.lit(None).cast(sql_type),
        lambda acc, value: F.coalesce(
            (acc + value).cast(sql_type), acc, value.cast(sql_type)
        ),
    )


def count_below(sorted_values: Column, threshold: Column) -> Column:
    """Count the elements of an ascending array below `threshold` using binary search. A null array gives 0."""
    exponents = F.sequence(
        F.floor(F.log2(F.greatest(F.size(sorted_values), F.lit(1)))).cast("int") + 1,
        F.lit(0),
    )

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.get(sorted_values, candidate - 1) < threshold, candidate
        ).otherwise(count)

    return F.aggregate(exponents, F.lit(0), search_step)


def aggregate_by_key(
    items: Column,
    key_func: Callable[[Column], Column],
    agg_func: Callable[[Column, Column], Column],
) -> Column:
    """Group an array by key and return `agg_func(key, members)` for each distinct key, in ascending order.

    Items are sorted by their own value rather than by key, so `key_func` must return non-null keys that are
    non-decreasing in that order.
    """

    def aggregate_groups(sorted_items: Column, keys: Column) -> Column:
        def aggregate_group(bounds: Column) -> Column:
            members = F.transform(
                F.sequence(bounds.before, bounds.after - 1),
                lambda i: F.get(sorted_items, i),
            )
            return bind_once(
                members, lambda group: agg_func(F.get(keys, bounds.before), group)
            )

        boundaries = F.filter(
            F.sequence(F.lit(0), F.size(keys)),
            lambda i: ~F.get(keys, i).eqNullSafe(F.get(keys, i - 1)),
        )
        return F.transform(consecutive_pairs(boundaries), aggregate_group)

    return bind_once(
        F.sort_array(items),
        lambda sorted_items: bind_once(
            F.transform(sorted_items, key_func),
            lambda keys: aggregate_groups(sorted_items, keys),
        ),
    )


def consecutive_pairs(items: Column) -> Column:
    """Return each pair of consecutive elements as a (before, after) struct."""

    def build_pairs(elements: Column) -> Column:
        tail = F.slice(elements, 2, F.greatest(F.size(elements), F.lit(0)))
        return F.transform(
            tail, lambda after, i: struct_of(before=F.get(elements, i), after=after)
        )

    return bind_once(items, build_pairs)


def runs(values: Column, max_step: Column | int) -> Column:
    """Return (first, last) for each maximal run of sorted numbers with gaps of at most `max_step` (gaps and islands)."""

    def find_runs(sorted_values: Column) -> Column:
        def is_gap(low: Column, high: Column) -> Column:
            return F.coalesce(high - low > max_step, F.lit(True))

        run_starts = F.filter(
            sorted_values, lambda value, i: is_gap(F.get(sorted_values, i - 1), value)
        )
        run_ends = F.filter(
            sorted_values, lambda value, i: is_gap(value, F.get(sorted_values, i + 1))
        )
        return F.zip_with(
            run_starts, run_ends, lambda first, last: struct_of(first=first, last=last)
        )

    return bind_once(F.sort_array(values), find_runs)
