"""Phone number normalisation, and phone and email validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, regexp_replace, rlike

# A valid phone number has eleven digits and starts with the trunk prefix, not the country code.
PHONE_LENGTH = 11
COUNTRY_CODE = "7"
TRUNK_PREFIX = "8"
# Regex for a well-formed email address.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def extract_phone_digits(phone: Column | str) -> Column:
    """Extract the ASCII digits from a phone number."""
    return regexp_replace(phone, "[^0-9]+", "")


def normalise_phone(phone: Column | str) -> Column:
    """Strip non-digits and replace a leading country code with the trunk prefix."""
    return regexp_replace(
        extract_phone_digits(phone), rf"\A{COUNTRY_CODE}", TRUNK_PREFIX
    )


def has_phone_length(phone: Column | str) -> Column:
    return length(extract_phone_digits(phone)) == PHONE_LENGTH


def is_email(email: Column | str) -> Column:
    """Check whether the entire untrimmed string is an email address."""
    return rlike(email, lit(rf"\A{EMAIL_PATTERN}\z"))
