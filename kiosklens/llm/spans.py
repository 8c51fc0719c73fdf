"""SQL expressions over arrays of spans: zero-based, end-exclusive ``(start, end)`` intervals."""

from __future__ import annotations

SPANS_TYPE = "array<struct<start: int, end: int>>"
EMPTY_SPANS = f"cast(array() AS {SPANS_TYPE})"


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` so each binding is evaluated once; later bindings can reference earlier ones.

    The optimizer may inline a column into a lambda and recompute it for every element. It never
    does that with a lambda variable.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def span(start: str, end: str) -> str:
    """Build a span struct from ``start`` and ``end`` expressions."""
    return f"named_struct('start', int({start}), 'end', int({end}))"


def merge_spans(spans: str) -> str:
    """Merge overlapping or adjacent ``spans`` into sorted, disjoint spans."""
    merged_starts = "filter(_starts, (s, i) -> i = 0 OR s > get(_ends, i - 1))"
    merged_ends = "filter(_ends, (e, i) -> coalesce(get(_starts, i + 1) > e, true))"
    return let(
        f"zip_with({merged_starts}, {merged_ends}, (s, e) -> {span('s', 'e')})",
        _spans=spans,
        _starts="sort_array(_spans.start)",
        _ends="sort_array(_spans.end)",
    )


def total_span_length(spans: str) -> str:
    """Sum the lengths of disjoint ``spans``."""
    return f"aggregate({spans}, 0L, (total, s) -> total + s.end - s.start)"


def remove_byte_spans(data: str, spans: str) -> str:
    """Remove the bytes covered by the merged ``spans`` from the binary ``data``."""
    segments = _transform_gaps(
        spans, "length(_data)", "string(substring(_data, s + 1, e - s))"
    )
    return let(f"binary(array_join({segments}, ''))", _data=data)


def remove_array_spans(elements: str, spans: str) -> str:
    """Remove the positions covered by the merged ``spans`` from the array ``elements``."""
    segments = _transform_gaps(
        spans, "size(_elements)", "slice(_elements, s + 1, e - s)"
    )
    return let(f"flatten({segments})", _elements=elements)


def prefix_sums(numbers: str, chunk_size: int = 256) -> str:
    """Compute the inclusive prefix sums of a non-empty int array.

    Appending to an array copies it, so sums are computed within chunks and then across chunks.
    """

    def scan_from_zero(values: str) -> str:
        merge_fn = "(sums, n) -> array_append(sums, element_at(sums, -1) + n)"
        return f"aggregate({values}, array(0), {merge_fn})"

    chunk_sums = scan_from_zero(f"slice(_numbers, first, {chunk_size})")
    global_sums = f"transform(slice(c, 2, {chunk_size}), n -> n + _bases[i])"
    return let(
        f"flatten(transform(_chunks, (c, i) -> {global_sums}))",
        _numbers=numbers,
        _chunks=f"transform(sequence(1, size(_numbers), {chunk_size}), first -> {chunk_sums})",
        _bases=scan_from_zero("transform(_chunks, c -> element_at(c, -1))"),
    )


def _transform_gaps(spans: str, length: str, gap_expr: str) -> str:
    """Evaluate ``gap_expr`` for each gap ``(s, e)`` before, between and after ``spans``."""
    starts = f"concat(array(0), {spans}.end)"
    ends = f"concat({spans}.start, array({length}))"
    return f"zip_with({starts}, {ends}, (s, e) -> {gap_expr})"
