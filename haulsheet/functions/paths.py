"""Path helpers for the ``pdf/source=<name>/...`` and ``txt/source=<name>/...`` layout."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring_index,
    transform,
    when,
)

PDF_FOLDER = "pdf/"
TEXT_FOLDER = "txt/"

# Characters that are not percent-encoded in file URLs: this ASCII subset and all non-ASCII ones.
_URL_SAFE = r"A-Za-z0-9/\-_.!~*'():@&=+$,;\x{80}-\x{10FFFF}"


def source_folder(root_dir: str, source: str | None) -> str:
    """Return a source's partition directory, or ``root_dir`` if ``source`` is ``None``."""
    return root_dir if source is None else f"{root_dir}source={source}/"


def source_of(path: Column) -> Column:
    """Return the name from the path's first ``source=<name>`` directory, or ``''`` if absent."""
    return regexp_extract(path, r"(?:\A|/)source=([^/]*)/", 1)


def document_name(path: Column) -> Column:
    """Return a text file's identifier: its path from ``txt/source=`` onward, or the full path."""
    return regexp_replace(path, f"(?is)\\A(?:.*?/)??(?={TEXT_FOLDER}source=)", "")


def is_pdf(path: Column) -> Column:
    """Check whether the path ends in ``.pdf`` (case-insensitive)."""
    return path.rlike(r"(?i)\.pdf\z")


def is_hidden(path: Column) -> Column:
    """Check whether the basename starts with a dot or an underscore."""
    return substring_index(path, "/", -1).rlike(r"\A[._]")


def mirror_path(
    path: Column, old_root: str = PDF_FOLDER, new_root: str = TEXT_FOLDER
) -> Column:
    """Replace the path's ``old_root`` prefix with ``new_root`` and its extension with ``.txt``."""
    rebased_path = concat(lit(new_root), substr(path, lit(len(old_root) + 1)))
    target_path = when(path.startswith(old_root), rebased_path).otherwise(path)
    return concat(regexp_replace(target_path, r"\.[^./]*\z", ""), lit(".txt"))


def url_encoded(path: Column) -> Column:
    """Percent-encode a path as Spark's file sources do, e.g. a space becomes ``%20``."""
    tokens = regexp_extract_all(path, lit(f"(?s)[{_URL_SAFE}]+|."), 0)
    encoded_tokens = transform(
        tokens,
        lambda token: when(token.rlike(f"[{_URL_SAFE}]"), token).otherwise(
            format_string("%%%02X", F.ascii(token))
        ),
    )
    return array_join(encoded_tokens, "")
