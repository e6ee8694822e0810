"""Column expressions and business vocabulary shared by all operators."""

from lifecycle_marts.functions.measures import flag, ratio, utc_date
from lifecycle_marts.functions.text import parse_amount_text, parse_date_text, tidy

__all__ = ["flag", "ratio", "utc_date", "tidy", "parse_date_text", "parse_amount_text"]
