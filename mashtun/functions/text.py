"""Predicates and key builders for string columns. Only U+0020 is trimmed; tabs and no-break spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
    zip_with,
)

Text = Column | str

_DECIMAL = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
_MIN_PHONE_DIGITS = 7


def as_column(value: Text) -> Column:
    """Resolve a Column or column name to a Column, treating dots and backticks in the name literally."""
    return (
        value
        if isinstance(value, Column)
        else col("`" + value.replace("`", "``") + "`")
    )


def is_filled(text: Text) -> Column:
    """Check whether the text is non-null and non-blank. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & (trim(text) != "")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_text(text: Text) -> Column:
    """Trim, lowercase and normalize the text to Unicode NFC.

    Spark has no normalization function but bundles ICU, which is called only for non-ASCII text.
    """
    text = as_column(text)
    lowered = lower(trim(text))
    composed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), lowered, lit(False)
    )
    return when(octet_length(text) > length(text), composed).otherwise(lowered)


def location_key(country: Text = "country", state: Text = "state") -> Column:
    """Join country and state with an underscore, untrimmed. Distinct locations can share a key, so never split it."""
    return concat(as_column(country), lit("_"), as_column(state))


def parse_decimal(text: Text) -> Column:
    """Parse a plain decimal such as ` -12.5` as a double. Returns null for commas, exponents, NaN and anything else."""
    trimmed = trim(as_column(text))
    return when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))


def parse_decimal_lenient(text: Text) -> Column:
    """Parse like `parse_decimal`, but also accept a comma as the decimal separator."""
    return parse_decimal(replace(as_column(text), lit(","), lit(".")))


def phone_key(phone: Text = "phone") -> Column:
    """Normalize a phone number to its digits, or return null if there are too few to identify a line."""
    digits = regexp_replace(as_column(phone), "[^0-9]", "")
    return when(length(digits) >= _MIN_PHONE_DIGITS, digits)


def site_key(url: Text = "website_url") -> Column:
    """Trim and lowercase a website URL, or return null if it is missing or blank."""
    return null_if_empty(lower(trim(as_column(url))))


def words(text: Text) -> Column:
    """Tokenize the text into lowercase alphanumeric words. Returns an empty array for null."""
    lowered = lower(coalesce(as_column(text), lit("")))
    return regexp_extract_all(lowered, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two strings, in code points."""
    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda x, y: x.eqNullSafe(y)
    )
    first_mismatch = array_position(char_matches, False)
    return (
        when(first_mismatch > 0, first_mismatch - 1).otherwise(length(left)).cast("int")
    )
