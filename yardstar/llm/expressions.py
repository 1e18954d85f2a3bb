"""Building blocks for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    floor,
    get,
    lit,
    log2,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
)

PAGE_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it inside a lambda."""
    return transform(array(value), body)[0]


def doubling_steps(items: Column) -> Column:
    """Return powers of two (1, 2, 4, ...) that sum to at least the size of the array."""
    exponents = sequence(lit(0), log2(size(items) + 1).cast("int"))
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n).

    The second argument to `combine` is null when there is no earlier element left to combine.
    """

    def apply_scan_step(acc: Column, step: Column) -> Column:
        return transform(
            acc, lambda total, index: combine(total, get(acc, index - step))
        )

    return let(
        values, lambda items: aggregate(doubling_steps(items), items, apply_scan_step)
    )


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive cumulative sums of an array."""
    return prefix_scan(
        numbers, lambda total, previous: total + coalesce(previous, lit(0))
    )


def excerpts(text: Column, spans: Column) -> Column:
    """Extract the substring for each (start, end) span, given in code points with an exclusive end.

    Spark locates a code point by scanning from the start of the string. Splitting the text into
    fixed-size pages first keeps the cost linear when there are many spans.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        first_page, last_page = (
            floor(span[bound] / PAGE_CHARS).cast("int") for bound in ("start", "end")
        )
        page_text = array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return substring(
            page_text, span["start"] % PAGE_CHARS + 1, span["end"] - span["start"]
        )

    text_pages = regexp_extract_all(text, lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0)
    return let(
        text_pages,
        lambda pages: transform(spans, lambda span: extract_span(pages, span)),
    )


def map_lookup(key: Column, mapping: Mapping[str, object], default: object) -> Column:
    """Look up `key` in a small literal map, falling back to `default`."""
    if not mapping:
        return lit(default)
    map_col = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(map_col[key], lit(default))
