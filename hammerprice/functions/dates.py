"""Date helpers for the two text date forms of the stored tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Auction dates are stored as unpadded month-day-year text, e.g. 3-7-2023.
SALE_DATE_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
SALE_DATE_FORMAT = "M-d-yyyy"
# Model versions are training dates as zero-padded month-day-year text.
VERSION_FORMAT = "MM-dd-yyyy"


def parse_sale_date(text: Column) -> Column:
    """A real calendar date from M-d-yyyy text (one or two digit month and day), else NULL."""
    return F.when(text.rlike(SALE_DATE_PATTERN), F.try_to_date(text, SALE_DATE_FORMAT))


def version_label(day: Column) -> Column:
    """A model version label: the date as MM-dd-yyyy."""
    return F.date_format(day, VERSION_FORMAT)
