"""Text and array column expressions shared by multiple operators."""

from __future__ import annotations

import string
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly or inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Return ``combine(*window)`` for each sliding window of ``width`` items, or an empty array if there are fewer."""
    last_start = F.size(items) - width
    windows = F.transform(
        F.sequence(F.lit(0), last_start),
        lambda i: combine(*(items[i + j] for j in range(width))),
    )
    return F.when(last_start >= 0, windows).otherwise(F.array())


def phrase(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an integer array. ``combine`` must be associative with identity 0.

    Doubling the stride each round takes O(n log n) steps, whereas appending to an accumulator would take O(n^2).
    """
    rounds = F.sequence(
        F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    )
    strides = F.transform(rounds, lambda exponent: F.pow(2, exponent).cast("int"))
    return F.aggregate(
        strides,
        values,
        lambda acc, stride: F.transform(
            acc, lambda x, i: combine(F.coalesce(F.get(acc, i - stride), F.lit(0)), x)
        ),
    )


def ceil_fraction_of(count: Column, fraction: Fraction) -> Column:
    """Return ``ceil(count * fraction)``, using integer arithmetic to avoid rounding errors."""
    scaled = count.cast("long") * fraction.numerator + fraction.denominator - 1
    return F.call_function("div", scaled, F.lit(fraction.denominator))


def to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(1_000_000)
