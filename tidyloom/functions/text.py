"""Character classes and regex helpers for the text jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words consist of ASCII letters or Han characters in this range. All other characters are delimiters.
FIRST_HAN, LAST_HAN = 0x4E00, 0x9FA5
HAN_CHARS = rf"\u{FIRST_HAN:x}-\u{LAST_HAN:x}"
LATIN_CHARS = "a-zA-Z"


def clean_text(text: Column | str, char_class: str = HAN_CHARS + LATIN_CHARS) -> Column:
    """Replace each code point outside the regex character class ``char_class`` with a space."""
    return F.regexp_replace(text, f"[^{char_class}]", " ")


def extract_letter_runs(
    text: Column | str, char_class: str, min_length: int = 1
) -> Column:
    """Extract all maximal runs of at least ``min_length`` characters in ``char_class``."""
    return F.regexp_extract_all(text, F.lit(f"[{char_class}]{{{min_length},}}"), 0)
