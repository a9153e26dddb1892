"""Column expressions shared by the jobs."""

from stagedoor.functions.text import email_domain, folded, full_name
from stagedoor.functions.time import as_of_date, clock, month_start, parse_as_of, upcoming

__all__ = [
    "as_of_date", "clock", "email_domain", "folded", "full_name", "month_start",
    "parse_as_of", "upcoming",
]
