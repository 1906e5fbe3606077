"""String expressions for titles, names and contact details."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_length(title: Column | str = "title") -> Column:
    """Return the length in code points, including whitespace; null for a null title."""
    return F.length(title).cast("long")


def completed_text(completed_col: str = "completed") -> Column:
    """Map true to ``done`` and false to ``not_done``, preserving nulls."""
    flag = F.col(completed_col)
    return F.when(flag, "done").when(~flag, "not_done")


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse runs of spaces, tabs and line breaks to one space, and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def distinct_words(text: Column | str) -> Column:
    """Extract distinct lowercase tokens made of Unicode letters, marks and decimal digits."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    )


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address."""
    return F.lower(F.trim(email))


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number so that comparisons ignore formatting."""
    return F.regexp_replace(phone, "[^0-9]", "")
