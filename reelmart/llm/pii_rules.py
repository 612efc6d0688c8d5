"""Column expressions that locate email addresses, IP addresses, card numbers and phone numbers.

The patterns never backtrack into or recurse over a run of characters, so matching is linear in the
text length. Spans have a `start` and an exclusive `end`, as zero-based code point offsets.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from reelmart.llm.frames import array_sum, let

CONTEXT_CHARACTERS = 48


class Rule(NamedTuple):
    """A PII regex, a cheaper prefilter regex with no false negatives, and a match validator."""

    kind: str
    pattern: str
    hint: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        # The Luhn check doubles every second digit from the right and sums the product's digits.
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    checksum = array_sum(
        transform(split(reverse(_extract_digits(value)), ""), apply_luhn_weight)
    )
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


RULES = (
    Rule(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]",
        _has_valid_octets,
    ),
    Rule("card", r"[0-9](?:[ -]?[0-9]){12,}+", "[0-9]", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)


def find_rule_spans(text: Column) -> Column:
    """Return the `kind`, `start` and `end` of each valid match, ordered by rule and then start.

    Each rule finds its leftmost, non-overlapping matches and drops those that fail validation.
    """

    def apply_rule(rule: Rule) -> Column:
        valid_matches = F.filter(
            find_matches(text, rule.pattern), lambda match: rule.accepts(match["value"])
        )
        spans = transform(valid_matches, lambda match: span(lit(rule.kind), match))
        return when(text.rlike(rule.hint), spans).otherwise(array())

    return concat(*map(apply_rule, RULES))


def classify_by_rules(value: Column) -> Column:
    """Return the kind of the first rule with a valid match within a short value, or null."""

    def apply_rule(rule: Rule) -> Column:
        matches = regexp_extract_all(value, lit(rule.pattern), 0)
        return when(exists(matches, rule.accepts), rule.kind)

    return coalesce(*map(apply_rule, RULES))


def span(kind: Column, match: Column) -> Column:
    """Convert a match to a span struct of the given kind."""
    return struct(
        kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return each regex match's `value`, `start` and `end`, with context `before` and `after` it.

    Spark does not return match offsets, so they are a running sum of the match and gap lengths.
    """

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        segment_lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda acc, length: acc + length),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                right(gaps[i], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    values = regexp_extract_all(text, lit(pattern), 0)
    return let(
        struct(values.alias("values"), split(text, pattern).alias("gaps")),
        locate_matches,
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    The array is split into about sqrt(n) blocks, as aggregating each prefix separately is O(n^2).
    """

    def aggregate_prefix(values: Column, length: Column, initial: Column) -> Column:
        return aggregate(F.slice(values, 1, length), initial, combine)

    def split_into_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        starts = sequence(lit(1), size(values) + 1, block_size)
        return transform(starts, lambda start: F.slice(values, start, block_size))

    def scan_with_totals(blocks: Column, block_totals: Column) -> Column:
        def scan_block(block: Column, index: Column) -> Column:
            return let(
                aggregate_prefix(block_totals, index, lit(0)),
                lambda carry: transform(
                    block, lambda _, i: aggregate_prefix(block, i + 1, carry)
                ),
            )

        return flatten(transform(blocks, scan_block))

    def scan_all_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), combine)
        )
        return let(block_totals, lambda totals: scan_with_totals(blocks, totals))

    return let(let(numbers, split_into_blocks), scan_all_blocks)
