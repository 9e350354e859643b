"""Text normalisation that handles all Unicode whitespace, not just ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, to_column

# Unicode whitespace, which ends at U+3000, plus the separators U+001C..U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip_text(text: ColumnOrName, default: str | None = None) -> Column:
    """Trim leading and trailing whitespace. ``default`` replaces nulls but not blank strings."""
    text = to_column(text)
    # Fast path: most values start and end in printable ASCII; checking is far cheaper than a trim.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    stripped = F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))
    return stripped if default is None else F.coalesce(stripped, F.lit(default))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or only whitespace. Null input returns null."""
    return matches_fully(text, f"{WHITESPACE_CLASS}*+")


def normalise_text(text: ColumnOrName, separator: str = " ") -> Column:
    """Trim, lowercase and collapse each inner run of whitespace into one ``separator``."""
    return F.regexp_replace(
        F.lower(strip_text(text)), f"{WHITESPACE_CLASS}+", separator
    )


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the whole text matches. Unlike ``$``, this won't ignore a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def extract_padded(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from a full match, ignoring surrounding whitespace; else null."""
    padded_pattern = rf"\A{WHITESPACE_CLASS}*+{pattern}{WHITESPACE_CLASS}*+\z"
    return F.nullif(F.regexp_extract(text, padded_pattern, group), F.lit(""))


def format_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Concatenate the prefix and the number, zero-padded to ``width`` digits without truncation."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", number))
