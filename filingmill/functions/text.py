"""Decoding, line splitting and character validation for untrusted text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode category Zs, the space separators.
SPACES = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
# All characters treated as line terminators.
LINE_TERMINATORS = "\n\v\f\r\x1c\x1d\x1e\x85\u2028\u2029"
# Field padding within a line: the remaining Unicode whitespace and the unit separator.
PADDING_CHARS = "\t\x1f" + SPACES

REPLACEMENT_CHARACTER = "\ufffd"


def decode_utf8_ignore_errors(content: Column) -> Column:
    """Decode UTF-8, dropping invalid bytes but preserving validly encoded U+FFFD characters.

    Spark replaces invalid bytes with U+FFFD, so existing U+FFFDs are escaped as CR while the replacements are removed.
    To free CR as a sentinel, CRs in a malformed value are converted to LFs, which preserves its size and line boundaries.
    """
    text = content.cast("string")
    replacement = F.lit(REPLACEMENT_CHARACTER)
    cr = F.lit("\r")
    escaped = F.replace(F.replace(text, cr, F.lit("\n")), replacement, cr)
    repaired = F.replace(
        F.replace(F.make_valid_utf8(escaped), replacement), cr, replacement
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def invalid_bytes(content: Column) -> Column:
    """Count the invalid bytes dropped during UTF-8 decoding."""
    return F.octet_length(content) - F.octet_length(decode_utf8_ignore_errors(content))


def decode_lines(content: Column) -> Column:
    """Decode bytes and return the non-empty lines in order."""
    return F.array_remove(
        F.split(decode_utf8_ignore_errors(content), f"[{LINE_TERMINATORS}]"), ""
    )


def strip_padding(text: Column) -> Column:
    """Strip leading and trailing whitespace; Spark's ``trim`` would remove only U+0020."""
    return F.btrim(text, F.lit(PADDING_CHARS))


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only space separators. Tabs do not count as blank."""
    return text.rlike(rf"^[{SPACES}]*\z")


def is_digits(text: Column, length: int | None = None) -> Column:
    """Check whether a string is all ASCII digits: one or more, or exactly ``length``. Rejects a trailing newline."""
    quantifier = "+" if length is None else f"{{{length}}}"
    return text.rlike(rf"^[0-9]{quantifier}\z")


def strip_leading_zeros(digits: Column) -> Column:
    """Strip leading zeros from a numeric string of any length."""
    return F.regexp_replace(digits, "^0+", "")


def name_key(name: Column) -> Column:
    """Normalize a name by keeping only ASCII letters and digits and converting to uppercase."""
    # The POSIX class is ASCII-only, and at high core counts it is ten times faster than negated character ranges.
    return F.upper(F.regexp_replace(name, r"\P{Alnum}+", ""))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of a string."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), 1))
