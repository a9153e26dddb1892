"""Text expressions: folding for comparisons, full names, email domains.

Names, titles and emails are typed by people and differ in case and accents
for the same thing.  Comparisons and groupings therefore use the
``UNICODE_CI_AI`` collation (case- and accent-insensitive, blanks kept), while
the stored spelling is kept for display.  A group is labelled with the
smallest of its spellings by code point, which ``min`` over the binary string
gives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Collation for matching text ignoring case and accents but not blanks.
CI_AI = "UNICODE_CI_AI"


def folded(col: Column | str, collation: str = CI_AI) -> Column:
    """``col`` under a collation, for equality tests and grouping."""
    return F.collate(F.col(col) if isinstance(col, str) else col, collation)


def full_name(name: Column | str = "name", surname: Column | str = "surname") -> Column:
    """Name, one space, surname; null when either part is null."""
    name = F.col(name) if isinstance(name, str) else name
    surname = F.col(surname) if isinstance(surname, str) else surname
    return F.concat(name, F.lit(" "), surname)


def email_domain(email: Column | str = "email") -> Column:
    """Text after the last ``@``, or the whole address when it has none."""
    email = F.col(email) if isinstance(email, str) else email
    return F.substring_index(email, "@", -1)
