"""Column expressions for text. Null is treated as an empty string."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    split,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words as a long."""
    return size(split_words(text)).cast("long")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return split(null_to_empty(text), "\n")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    text = null_to_empty(text)
    # For ASCII-only text, lower is equivalent to translate and much cheaper.
    return when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def text_fingerprint(text: Column | str) -> Column:
    """Return a 64-bit fingerprint of the text, used as a key to process duplicates only once.

    The probability of at least one collision among a billion distinct texts is about 3%.
    """
    return xxhash64(null_to_empty(text))
