"""Format validation for customer names, email addresses and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.fields import matches_fully

# Accepted formats: Latin or Russian names, email addresses and +7 phone numbers.
# The dot before the top-level domain in EMAIL_FORMAT is unescaped, so "a@bcde" is accepted.
NAME_FORMAT = r"[A-Za-zА-Яа-яЁё][- A-Za-zА-Яа-яЁё]*"
EMAIL_FORMAT = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,}"
STRICT_EMAIL_FORMAT = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_FORMAT = r"\+7[0-9]{10}"


def contact_format_violations(*, strict_email: bool = False) -> dict[str, Column]:
    """Map each contact column to a predicate that is true when its format is invalid.

    Nulls pass and empty strings fail. ``strict_email`` requires a literal dot in the domain.
    """
    patterns = {
        "customer_name": NAME_FORMAT,
        "customer_surname": NAME_FORMAT,
        "customer_primary_email": STRICT_EMAIL_FORMAT if strict_email else EMAIL_FORMAT,
        "customer_primary_phone": PHONE_FORMAT,
    }
    return {
        name: ~matches_fully(F.col(name), pattern) for name, pattern in patterns.items()
    }
