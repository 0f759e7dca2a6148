"""Column expressions over arrays of positions and spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def merged_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open ``(start, end)`` spans into a sorted array of disjoint spans.

    Starts and ends are sorted independently. A new span begins wherever a start exceeds the previous end.
    """

    def merge(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return _let(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )


def replace_spans(value: Column, spans: Column, replacement: str = "") -> Column:
    """Replace sorted, disjoint spans with ``replacement`` and return a string. Binary values use byte offsets."""

    def replace(text: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(text))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, replacement)

    return F.when(F.size(spans) > 0, _let(value, replace)).otherwise(
        value.cast("string")
    )


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def running_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array.

    Appending copies the array, so a single fold would be quadratic. Instead, slices of about sqrt(n)
    elements are summed separately, each starting from the total of the preceding slices.
    """

    def prefix_sums(array: Column, initial: Column) -> Column:
        initial_sums = F.array(initial).cast("array<int>")
        return F.aggregate(
            array,
            initial_sums,
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_slices(array: Column) -> Column:
        slice_size = F.ceil(F.sqrt(F.size(array))).cast("int")
        return F.transform(
            F.sequence(F.lit(1), F.size(array), slice_size),
            lambda start: F.slice(array, start, slice_size),
        )

    def accumulate_slices(slices: Column) -> Column:
        totals = F.transform(
            slices, lambda part: F.aggregate(part, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(prefix_sums(totals, F.lit(0)), 1, F.size(slices))
        return F.flatten(
            F.zip_with(
                slices,
                offsets,
                lambda part, offset: F.slice(
                    prefix_sums(part, offset), 2, F.size(part)
                ),
            )
        )

    return _let(_let(values, split_into_slices), accumulate_slices)
