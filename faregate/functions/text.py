"""Column functions for splitting, cleaning and validating the fields of a text line.

A comma is a delimiter when an even number of double quotes follows it on the same line. A lookahead
at every comma would take quadratic time, so these patterns scan the line once from left to right
instead: quotes are paired in order, and if their count is odd, the first quote is treated as the
unpaired one. Quote pairs use possessive quantifiers, so the JVM regex engine cannot overflow the
stack on lines with many quotes.
"""

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    substring,
    transform,
    translate,
    trim,
    unhex,
    when,
)

# Every character up to U+0020 is treated as whitespace.
_TRIM_CHARS = "".join(map(chr, range(0x21)))

# Missing-value markers: a blank string, "null" or "none" (case-insensitive).
_MISSING_PATTERN = r"\A(?:[\x00-\x20]*|(?i:null|none))\z"

_FIELD_PATTERN = r'[^,"]*(?:"[^"]*"[^,"]*)*+'
_THROUGH_UNPAIRED_QUOTE = r'[^"]*"'
_PAIRED_QUOTES_TO_END = r'[^"]*(?:"[^"]*"[^"]*)*+\z'


def split_fields(line: Column) -> Column:
    """Split a line into its raw fields, including empty ones."""
    prefix_pattern = rf"(?:\A{_THROUGH_UNPAIRED_QUOTE}(?={_PAIRED_QUOTES_TO_END}))?"
    matches = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({prefix_pattern}{_FIELD_PATTERN}),")
    )
    return when(line.contains('"'), matches).otherwise(split(line, ","))


def extract_fields(line: Column, positions: Collection[int], min_fields: int) -> Column:
    """Split a line faster than `split_fields`, guaranteeing only the fields at `positions`.

    The result has `min_fields` elements if the line has at least that many fields, otherwise fewer.
    Lines never contain a line feed, so it is safe as a temporary delimiter for captured fields.
    """
    if max(positions) >= min_fields - 1:
        raise ValueError("pick fields that lie before the last required one")
    field_patterns = [f"(?:{_THROUGH_UNPAIRED_QUOTE})??{_FIELD_PATTERN}"] + [
        _FIELD_PATTERN
    ] * (min_fields - 2)
    prefix_pattern = "".join(
        f"({f})," if i in positions else f"{f}," for i, f in enumerate(field_patterns)
    )
    group_refs = {
        position: f"${group}" for group, position in enumerate(sorted(positions), 1)
    }
    replacement = "\n".join(
        group_refs.get(position, "") for position in range(min_fields)
    )
    delimited = regexp_replace(
        line, rf"\A{prefix_pattern}{_PAIRED_QUOTES_TO_END}", replacement
    )
    return when(line.contains('"'), split(delimited, "\n")).otherwise(
        split(line, ",", min_fields)
    )


def clean_field(field: Column) -> Column:
    """Trim a field, then strip one quote from each end, preserving whitespace inside the quotes."""
    # Fast path: whitespace and quotes sort before "#", so two comparisons skip most fields.
    is_clean = (field >= "#") & (substring(field, -1, 1) >= "#")
    unquoted = regexp_replace(btrim(field, lit(_TRIM_CHARS)), r'\A"|"\z', "")
    return when(is_clean, field).otherwise(unquoted)


def clean_fields(line: Column) -> Column:
    """Split a line into fields and clean each one."""
    return transform(split_fields(line), clean_field)


def is_missing(text: Column) -> Column:
    """Check if `text` is null, blank, or exactly `null` or `none` in any case. Never returns null."""
    # Two cheap byte-level checks skip the regex for nearly all non-missing values.
    maybe_missing = (text < "!") | (octet_length(text) == 4)
    return text.isNull() | (maybe_missing & text.rlike(_MISSING_PATTERN))


def null_if_missing(text: Column) -> Column:
    """Replace missing values (see `is_missing`) with null."""
    return when(~is_missing(text), text)


def parse_strict_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit int. Padded or invalid input returns null."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def normalize_label(label: Column) -> Column:
    """Trim a label, collapse its whitespace and lowercase ASCII letters only."""
    is_ascii = octet_length(label) == length(label)
    translated = translate(label, ascii_uppercase, ascii_lowercase)
    lowercased = when(is_ascii, lower(label)).otherwise(translated)
    return trim(regexp_replace(lowercased, r"[\x00-\x20]+", " "))


def join_with_commas(*columns: str) -> Column:
    """Concatenate the named columns into a comma-separated line, without quoting."""
    return concat_ws(",", *(col(name).cast("string") for name in columns))


def sha256_digest(text: str | Column) -> Column:
    """Return the 32-byte SHA-256 digest of `text`, for use as a compact shuffle key."""
    return unhex(sha2(text, 256))
