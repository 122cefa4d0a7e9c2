"""Trimming, case folding and normalization of converted text before extraction.

A literal ``replace`` or ``contains`` costs a third as much as a regex, so the steps prefer them
and run a regex only on the documents that need it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    equal_null,
    length,
    lit,
    lower,
    nullif,
    nvl,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    upper,
    when,
)

from haulsheet.functions.expressions import bind
from haulsheet.functions.patterns import FLAGS, WORD_CHARS, WORD_END

# The characters with the Unicode White_Space property.
ASCII_WHITE_SPACE = " \t\n\v\f\r"
WHITE_SPACE = (
    ASCII_WHITE_SPACE
    + "\x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# Line terminators after CR is normalized: LF, VT, FF, FS, GS, RS, NEL, U+2028 and U+2029.
LINE_BREAKS = r"\n\x0B\f\x1C\x1D\x1E\x85\x{2028}-\x{2029}"

# Matches a non-empty line. Printable ASCII is matched as a single range, which is faster.
LINE = f"(?:[^{LINE_BREAKS}][ -~]*)++"

# Spellings that vary by converter or broker, mapped to the canonical form extraction expects.
LABEL_REWRITES = (
    (f"Pickup{WORD_END}", "Pickup"),
    (r"Del\.\s*Date", "Delivery Date"),
    ("Miami Lake,s", "Miami Lakes"),
)


def trimmed(value: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only strips spaces."""
    return btrim(value, lit(WHITE_SPACE))


def _bulk_trimmed(value: Column | str, also: str = "") -> Column:
    """Trim whitespace and ``also`` characters, with an ASCII fast path for many values per row."""
    is_ascii = equal_null(length(value), octet_length(value))
    return btrim(
        value, when(is_ascii, ASCII_WHITE_SPACE + also).otherwise(WHITE_SPACE + also)
    )


def null_to_empty(value: Column | str) -> Column:
    """Replace null with ``''``."""
    return coalesce(value, lit(""))


def empty_to_null(value: Column | str) -> Column:
    """Replace ``''`` with null."""
    return nullif(value, lit(""))


def is_filled(value: Column | str) -> Column:
    """Return whether the value is non-blank. Checking the first byte usually avoids a trim."""
    value = col(value) if isinstance(value, str) else value
    return nvl(
        (value != "") & (value.between("!", "~") | (trimmed(value) != "")), lit(False)
    )


def trim_to_null(value: Column | str) -> Column:
    """Trim the value, returning null if it is blank."""
    return empty_to_null(trimmed(value))


def folded(value: Column | str) -> Column:
    """Trim and lowercase the value for comparison, returning null if it is blank."""
    return when(is_filled(value), lower(_bulk_trimmed(value)))


def digits(value: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(value, "[^0-9]+", "")


def alphanumerics(value: Column | str) -> Column:
    """Remove all characters except ASCII letters and digits, and uppercase the result."""
    return upper(regexp_replace(value, "[^A-Za-z0-9]+", ""))


def _replace_if_present(text: Column, old: str, new: str) -> Column:
    """Replace a rare substring, checking first with ``contains``, which is three times as fast."""
    return bind(
        text,
        lambda t: when(t.contains(old), replace(t, lit(old), lit(new))).otherwise(t),
    )


def _collapse_runs(text: Column, min_run: str) -> Column:
    """Collapse runs at least as long as ``min_run`` to ``len(min_run) - 1`` characters."""
    return bind(
        text,
        lambda t: when(
            t.contains(min_run), regexp_replace(t, f"{min_run}+", min_run[1:])
        ).otherwise(t),
    )


def strip_emphasis(text: Column) -> Column:
    """Remove runs of two or more asterisks, preserving single asterisks."""
    return bind(
        text,
        lambda raw: when(
            raw.contains("***"), regexp_replace(raw, r"\*\*+", "")
        ).otherwise(replace(raw, lit("**"))),
    )


def canonical_labels(
    text: Column, rewrites: Sequence[tuple[str, str]] = LABEL_REWRITES
) -> Column:
    """Apply ``(pattern, replacement)`` rewrites in order, ignoring case."""
    for pattern, replacement in rewrites:
        text = regexp_replace(text, FLAGS + pattern, replacement)
    return text


def collapse_whitespace(text: Column) -> Column:
    """Collapse runs of spaces, tabs and no-break spaces to one space; convert CRLF and CR to LF.

    Consecutive empty lines are collapsed to one.
    """
    for old, new in (("\t", " "), ("\xa0", " "), ("\r\n", "\n"), ("\r", "\n")):
        text = _replace_if_present(text, old, new)
    return _collapse_runs(_collapse_runs(text, "  "), "\n\n\n")


def join_wrapped_lines(text: Column) -> Column:
    """Replace an LF between a word character and an ASCII capital or digit with a space."""
    return regexp_replace(text, rf"\n(?=[A-Z0-9])(?<=[{WORD_CHARS}]\n)", " ")


def clean_lines(text: Column) -> Column:
    """Trim each line, drop empty lines and join the rest with LF."""
    lines = regexp_extract_all(text, lit(LINE), 0)
    lines = transform(lines, lambda line: _bulk_trimmed(line, also="\x1f"))
    return array_join(array_remove(lines, ""), "\n")


NORMALIZATION_STEPS = (
    strip_emphasis,
    canonical_labels,
    collapse_whitespace,
    join_wrapped_lines,
    clean_lines,
)


def normalize_text(text: Column) -> Column:
    """Apply all normalization steps in order, returning ``''`` for null.

    Not idempotent, so apply it exactly once. Blank lines prevent line joining and are then
    dropped, so a second pass would join lines that were never wrapped.
    """
    for step in NORMALIZATION_STEPS:
        text = step(text)
    return null_to_empty(text)
