"""Expressions that parse the market feed's socket payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    split,
    substring_index,
    when,
)

from barsmith.functions.numbers import lenient_double, invalidate_jvm_only_numbers

# Wire format: the frame header with the body length, the end-of-response marker, a bar block
# (from its opening to the next }]), and a single bar's value list with its field names.
FRAME_HEADER = r"~m~([0-9]+)~m~"
COMPLETION_MARKER = "series_completed"
BLOCK_OPENING = '"s":[{'
BAR_BLOCK = r'"s":\[\{(?:[^}]*+\}(?!\]))*+[^}]*+\}\]'
BAR_ENTRY = r'"v"\s*:\s*\[([^\]]*)\]'
ENTRY_FIELDS = ("epoch_seconds", "open", "high", "low", "close", "volume")


def has_completion_marker(payload: Column) -> Column:
    """Return whether the payload contains the completion marker."""
    return payload.contains(COMPLETION_MARKER)


def extract_frames(payload: Column) -> Column:
    """Split a payload into ``(length, body)`` frames. Each body ends at the next header."""
    parts = split(payload, FRAME_HEADER)
    return arrays_zip(
        regexp_extract_all(payload, lit(FRAME_HEADER), 1).alias("length"),
        F.slice(parts, 2, size(parts)).alias("body"),
    )


def extract_first_block(payload: Column) -> Column:
    """Return the first bar block in a payload, or null if there is none."""
    return regexp_substr(payload, lit(BAR_BLOCK))


def extract_all_blocks(payload: Column) -> Column:
    """Return all bar blocks in a payload, in order."""
    return regexp_extract_all(payload, lit(BAR_BLOCK), 0)


def entry_texts(block: Column) -> Column:
    """Extract each entry's raw value list from a block, without the brackets."""
    return regexp_extract_all(block, lit(BAR_ENTRY), 1)


def split_entry_fields(entry: Column) -> Column:
    """Split an entry into fields. Quoted strings are emptied so their commas are not delimiters."""
    unquoted = when(entry.contains('"'), regexp_replace(entry, '"[^"]*"', '""'))
    return F.slice(split(unquoted.otherwise(entry), ","), 1, len(ENTRY_FIELDS))


def entry_values(entry: Column) -> Column:
    """Parse an entry's fields as doubles. Invalid fields are null; short entries are not padded."""
    return split_entry_fields(invalidate_jvm_only_numbers(entry)).try_cast(
        "array<double>"
    )


def parse_entry_seconds(entry: Column) -> Column:
    """Parse only an entry's first field (epoch seconds), returning null if it is invalid."""
    return lenient_double(substring_index(entry, ",", 1), None)
