"""Text cleaning and tokenization."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    coalesce,
    collate,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
)

from newsdesk.defaults import LENGTH_BANDS

# The 29 whitespace code points, as the body of a regex character class: Unicode White_Space and
# the four separators U+001C to U+001F.
WHITE_SPACE = r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Java regex uses a lookup table for enumerated characters but tests ranges one by one. Enumerating
# the common characters and checking only the rest for whitespace is two to four times faster.
_DISALLOWED_CHARS = f"[^{string.ascii_lowercase}{string.digits} ](?<![{WHITE_SPACE}])"

# Once disallowed characters are removed, one range distinguishes alphanumerics from whitespace.
_LETTER, _SPACE = "[0-z]", "[^0-z]"


def clean_text(text: Column | str) -> Column:
    """Lowercase, remove everything except a-z, 0-9 and whitespace, then trim.

    Removed characters are not replaced with spaces, so hyphenated words are merged. Nulls and
    internal whitespace are preserved.
    """
    # Match trailing whitespace only from the start of a run, so internal runs are scanned once.
    trim_pattern = rf"\A{_SPACE}++|{_SPACE}(?<={_LETTER}{_SPACE}){_SPACE}*+\z"
    return regexp_replace(_lower_and_strip_chars(text), trim_pattern, "")


def tokenize(text: Column | str) -> Column:
    """Clean and split text into words, in order. Null or wordless text returns an empty array."""
    cleaned = _lower_and_strip_chars(coalesce(text, lit("")))
    return regexp_extract_all(cleaned, lit(f"{_LETTER}+"), 0)


def truncate_and_pad(ids: Column, length: int, pad_id: int) -> Column:
    """Truncate ``ids`` to ``length``, right-padding shorter arrays with ``pad_id``."""
    return concat(
        F.slice(ids, 1, length), array_repeat(lit(pad_id), length - size(ids))
    )


def length_band(n_tokens: Column, bands: Sequence[int] = LENGTH_BANDS) -> Column:
    """Return the largest lower bound in the ascending ``bands`` that is at most ``n_tokens``."""
    return array_max(array(*(when(n_tokens >= band, band) for band in bands)))


def _lower_and_strip_chars(text: Column | str) -> Column:
    # This collation makes lower() follow Unicode rules regardless of the executor's locale.
    lowered = lower(collate(text, "UNICODE")).cast("string collate UTF8_BINARY")
    return regexp_replace(lowered, _DISALLOWED_CHARS, "")
