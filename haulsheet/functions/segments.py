"""Split normalized text into sections, blocks and chunks. Markers are regex patterns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from haulsheet.functions.patterns import WORD_END, all_matches, first_match, text_up_to
from haulsheet.functions.text import trimmed


def section_between(
    text: Column, start_marker: str, terminators: Sequence[str]
) -> Column:
    """Extract the untrimmed text after the first ``start_marker``, up to a terminator or the end.

    Returns ``''`` if the marker is not found.
    """
    return first_match(text, f"{start_marker}({text_up_to(terminators)})")


def numbered_blocks(text: Column, keyword: str, terminators: Sequence[str]) -> Column:
    """Extract trimmed text after each ``<keyword> #<digits>``, up to the next one or a terminator."""
    marker = rf"{keyword}\s*#\s*[0-9]+"
    blocks = all_matches(text, f"{marker}({text_up_to([marker, *terminators])})")
    return transform(blocks, trimmed)


def keyword_blocks(text: Column, keyword: str, terminators: Sequence[str]) -> Column:
    """Extract trimmed text after each word ending in ``keyword``, up to a terminator."""
    blocks = all_matches(text, f"{keyword}{WORD_END}({text_up_to(terminators)})")
    return transform(blocks, trimmed)


def stop_slots(blocks: Column, num_slots: int) -> Column:
    """Return the first ``num_slots`` blocks in document order, to fit a table's fixed stop slots."""
    return F.slice(blocks, 1, num_slots)


def pieces(text: Column, marker: str) -> Column:
    """Split the text before every marker except the first. Concatenating the chunks restores it."""
    return all_matches(
        text, rf"(?:\A(?:.*?{marker})?|{marker}){text_up_to([marker])}", group=0
    )
