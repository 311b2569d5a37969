"""Operators on labelled, half-open wall-clock intervals: structs of (start_time, end_time, level).

They operate on arrays within a single row. Intervals are only compared within the same sleep log, so
matching and splitting them needs neither a join nor a window.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import bind_once, struct_of
from pulsehouse.functions.clock import HOUR, add_seconds, bucket_end, seconds_between


def interval(start: Column, end: Column, level: Column) -> Column:
    """Build an interval. Intervals sort by start, then end."""
    return struct_of(start_time=start, end_time=end, level=level)


def length(span: Column) -> Column:
    """Return the duration in seconds, which is negative for a reversed interval."""
    return seconds_between(span.start_time, span.end_time)


def filter_non_empty(spans: Column) -> Column:
    """Keep only intervals of positive length."""
    return F.filter(spans, lambda span: span.start_time < span.end_time)


def contains(outer: Column, inner: Column) -> Column:
    """Return whether `outer` fully contains `inner`, bounds inclusive."""
    return (inner.start_time >= outer.start_time) & (inner.end_time <= outer.end_time)


def filter_contained(outer: Column, spans: Column) -> Column:
    """Keep only intervals fully contained in `outer`."""
    return F.filter(spans, lambda span: contains(outer, span))


def overlap_seconds(a: Column, b: Column) -> Column:
    """Return the overlap of two intervals in seconds; zero or negative if they are disjoint."""
    return seconds_between(
        F.greatest(a.start_time, b.start_time), F.least(a.end_time, b.end_time)
    )


def overlay_intervals(spans: Column, overlays: Column) -> Column:
    """Split each span around the overlays it contains, and return the remaining segments with those overlays.

    Overlays not contained in any span are dropped, and spans without overlays are unchanged. Overlapping
    overlays produce a reversed segment between them, so segment lengths always sum to the span's length.
    """

    def split_span(span: Column, contained: Column) -> Column:
        starts = F.concat(F.array(span.start_time), contained.end_time)
        ends = F.concat(contained.start_time, F.array(span.end_time))
        segments = F.zip_with(
            starts, ends, lambda start, end: interval(start, end, span.level)
        )
        nonzero_segments = F.filter(
            segments, lambda segment: segment.start_time != segment.end_time
        )
        unsplit = F.array(interval(span.start_time, span.end_time, span.level))
        return F.when(F.size(contained) == 0, unsplit).otherwise(
            F.concat(nonzero_segments, contained)
        )

    def split_all_spans(sorted_overlays: Column) -> Column:
        return F.transform(
            spans,
            lambda span: bind_once(
                filter_contained(span, sorted_overlays),
                lambda contained: split_span(span, contained),
            ),
        )

    overlay_structs = F.transform(
        overlays, lambda span: interval(span.start_time, span.end_time, span.level)
    )
    return F.flatten(bind_once(F.sort_array(overlay_structs), split_all_spans))


def split_once(span: Column, width: int = HOUR) -> Column:
    """Split an interval between its start and end buckets, returning (bucket_end, level, seconds) structs.

    The first bucket gets the time up to its own end and the last gets the entire remainder, even if that is
    zero or longer than a bucket. For example, 01:30 to 04:15 gives 30 minutes at 02:00 and 135 at 05:00.
    """
    first_end = bucket_end(span.start_time, width)
    last_end = bucket_end(span.end_time, width)

    def allocate_to_buckets(bucket_ends: Column) -> Column:
        head = _bucket_share(
            bucket_ends.first, span, seconds_between(span.start_time, bucket_ends.first)
        )
        remainder = _bucket_share(
            bucket_ends.last, span, seconds_between(bucket_ends.first, span.end_time)
        )
        unsplit = _bucket_share(bucket_ends.first, span, length(span))
        return F.when(
            bucket_ends.first == bucket_ends.last, F.array(unsplit)
        ).otherwise(F.array(head, remainder))

    return bind_once(struct_of(first=first_end, last=last_end), allocate_to_buckets)


def split_exactly(span: Column, width: int = HOUR) -> Column:
    """Split an interval across all buckets by exact overlap, returning (bucket_end, level, seconds) structs."""
    first_end = bucket_end(span.start_time, width)
    last_end = bucket_end(add_seconds(span.end_time, -1), width)
    offsets = F.sequence(F.lit(0), seconds_between(first_end, last_end), F.lit(width))

    def allocate_to_bucket(end: Column) -> Column:
        return _bucket_share(
            end,
            span,
            overlap_seconds(span, interval(add_seconds(end, -width), end, span.level)),
        )

    bucket_ends = F.transform(offsets, lambda offset: add_seconds(first_end, offset))
    return F.when(
        span.start_time < span.end_time, F.transform(bucket_ends, allocate_to_bucket)
    ).otherwise(F.array())


def _bucket_share(end: Column, span: Column, seconds: Column) -> Column:
    return struct_of(bucket_end=end, level=span.level, seconds=seconds)
