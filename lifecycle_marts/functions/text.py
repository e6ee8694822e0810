"""Text normalisation and strict parsing of dates and amounts held as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d \u0085  "
    "           "
    "    　"
)

# yyyy-MM-dd, optionally followed by one space and a valid HH:mm:ss.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"

# An optional sign, digits, and optionally a point followed by digits.
AMOUNT_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def tidy(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner characters stay."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def parse_date_text(col: Column) -> Column:
    """Trimmed ``yyyy-MM-dd[ HH:mm:ss]`` naming a real calendar day, as a date; else null.

    The pattern check admits only that layout; the cast of its first ten
    characters then rejects impossible days such as 2024-02-30 (null, never an
    error) using Spark's own date parser, cheaper than a pattern formatter.
    """
    text = tidy(col)
    return F.when(text.rlike(DATE_TEXT), F.substring(text, 1, 10).try_cast("date"))


def parse_amount_text(col: Column, money: str = "decimal(18,2)") -> Column:
    """Trimmed signed decimal text as money, rounded half away from zero; else null.

    The cast to a fixed scale rounds half up (away from zero); values too large
    for the type become null rather than failing the job.
    """
    text = tidy(col)
    return F.when(text.rlike(AMOUNT_TEXT), text.try_cast(money))
