"""Helpers shared by the corpus operators: texts, lower case and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space: space and \t \n \v \f \r.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[ \t-\r]+"

# Anything but ASCII and characters that have no other lower case. What lower() does to newer
# letters depends on its Unicode version, so only these are left to it.
MAY_CHANGE = r"[^\x00-\x7F\u00A0-\u00BF\u00D7\u00DF-\u00FF\u2010-\u206F]"


def lower_each(text: Column) -> Column:
    """Lower-case A-Z and nothing else, by looking up every character."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ascii_lower(text: Column) -> Column:
    """The same, faster for long texts: only where `lower` might change more is each character looked up."""
    plain = (F.octet_length(text) == F.length(text)) | ~F.rlike(text, F.lit(MAY_CHANGE))
    return F.when(plain, F.lower(text)).otherwise(lower_each(text))


def words_of(text: Column) -> Column:
    """The words of a text in order; a NULL or blank text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))
