"""Words of a text, as Spark expressions and as byte operations for Python tasks.

Only the letters A to Z are lower-cased, and only ASCII characters separate
words, so both forms agree on every text in UTF-8.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every ASCII character that is not a letter or a digit, after lower-casing.
NOT_IN_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER_ASCII = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def ascii_lower(text: Column) -> Column:
    """`text` with A to Z lower-cased and every other character kept."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def alphanumeric_words(text: Column) -> Column:
    """The words of ASCII letters, digits and non-ASCII characters; none for null."""
    words = F.array_remove(F.split(ascii_lower(text), NOT_IN_WORD), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    """The number of `alphanumeric_words`."""
    words = F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")
    return F.coalesce(F.size(F.coalesce(words, F.array().cast("array<string>"))), F.lit(0)).cast("long")


def id_fold(doc_id: Column, folds: int) -> Column:
    """A fold from 0 to `folds` - 1 for a document, from the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds
