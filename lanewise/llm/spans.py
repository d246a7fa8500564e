"""Text spans as arrays of (start, end, kind, value). Offsets are in code points and the end is exclusive.

All helpers build SQL expressions whose cost scales with text length, regardless of the number of spans.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.llm.expressions import let, extract_matches, prefix_scan

SPANS_TYPE = "array<struct<start:int,end:int,kind:string,value:string>>"

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """Return a span for each regex match. `pattern` must not match the empty string."""

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            value.alias("value"),
        )

    def matches_to_spans(matches: Column) -> Column:
        preceding_gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            preceding_gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches, prefix_scan(offset_deltas, operator.add), build_span
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(SPANS_TYPE))

    return let(extract_matches(text, pattern), matches_to_spans)


def running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, then the overall maximum. Spans must be sorted by start."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def gaps(text: Column, spans: Column) -> Column:
    """Return the uncovered text before each span, then the trailing text. Spans must be sorted by start."""

    def extract_gaps(utf32: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            return F.decode(
                F.concat(
                    F.lit(_BYTE_ORDER_MARK),
                    utf32.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        return F.zip_with(
            running_max_end(spans),
            F.concat(spans["start"], F.array(F.length(text))),
            decode_slice,
        )

    # UTF-32 uses a fixed four bytes per code point, so slicing does not have to scan from the start of the text.
    return let(F.encode(text, "UTF-32"), extract_gaps)


def _replace_spans(
    text: Column, spans: Column, replace_fn: Callable[[Column, Column], Column]
) -> Column:
    replacements = F.zip_with(spans, running_max_end(spans), replace_fn)
    return F.array_join(
        F.zip_with(
            gaps(text, spans),
            replacements,
            lambda gap, repl: F.concat_ws("", gap, repl),
        ),
        "",
    )


def replace(
    text: Column, spans: Column, replace_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span using `replace_fn`. Spans must be sorted by start; overlaps get only the first replacement."""
    return _replace_spans(
        text,
        spans,
        lambda span, max_end: F.when(span.start >= max_end, replace_fn(span)),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace the spans with spaces, preserving all offsets. Spans must be sorted by start."""
    return _replace_spans(
        text,
        spans,
        lambda span, max_end: F.repeat(
            F.lit(" "), span.end - F.greatest(span.start, max_end)
        ),
    )


def count_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def format_spans(spans: Column, kinds: Sequence[str], kind_first: bool) -> Column:
    """Format the spans of the given `kinds` as comma-separated kind:start:end entries.

    Entries are sorted by start, then by index in `kinds`. `kind_first` swaps the two sort keys.
    """

    def to_sortable_entry(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(kinds)), span.kind)
        first_key, second_key = (
            (kind_rank, span.start) if kind_first else (span.start, kind_rank)
        )
        label = F.concat_ws(":", span.kind, span.start, span.end)
        return F.struct(
            first_key.alias("first"), second_key.alias("second"), label.alias("label")
        )

    selected_spans = F.filter(spans, lambda span: span.kind.isin(*kinds))
    return F.array_join(
        F.sort_array(F.transform(selected_spans, to_sortable_entry))["label"], ","
    )
