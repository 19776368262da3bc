"""Text normalization for whitespace, case, email addresses and folder names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    replace,
    translate,
    trim,
    url_decode,
    url_encode,
    when,
)

_WHITESPACE_PATTERN = "[ \t\r\n ]+"
_EMAIL_PATTERN = r"\A[^ @]+@[^ @]+\z"


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace to one space and trim. Return null if the result is empty."""
    return null_if_empty(trim(regexp_replace(text, _WHITESPACE_PATTERN, " ")))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only; lowercasing other letters can make distinct strings collide."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_email(text: Column | str) -> Column:
    """Trim and lowercase an email address. Return null unless it is local@domain with no spaces."""
    address = ascii_lower(trim(text))
    return when(address.rlike(_EMAIL_PATTERN), address)


def encode_folder_name(value: Column) -> Column:
    """Encode a value as a filesystem- and URI-safe name made of letters, digits and ``._-~``.

    Uses percent-encoding with ``~`` as the escape character, so ordinary names stay readable.
    """
    encoded = url_encode(value.cast("string"))
    for char, replacement in (("+", "%20"), ("*", "%2A"), ("%", "~")):
        encoded = replace(encoded, lit(char), lit(replacement))
    return coalesce(null_if_empty(encoded), lit("~"))


def decode_folder_name(name: Column) -> Column:
    """Reverse ``encode_folder_name``. Encoded nulls and empty strings both decode as empty."""
    return when(name == "~", "").otherwise(url_decode(translate(name, "~", "%")))
