"""Column expressions that normalise free-typed labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical spellings of the known category values, as the business tables use them.
SEGMENTS = ("Enterprise", "Mid-Market", "SMB", "Public Sector", "Startup")
SOURCE_TYPES = ("Web Form", "Partner", "Trade Show", "Outbound", "Referral", "Webinar")
PRODUCTS = (
    "Mobile Prepaid",
    "Mobile Postpaid",
    "Home Broadband",
    "Fiber 1G",
    "TV Basic",
    "TV Premium",
    "Business Voice",
)
CHANNELS = ("tv", "radio", "social_media", "online_display", "search", "direct_mail", "newspaper")


# ASCII white space removed from both ends of free-typed labels.
WHITESPACE = " \t\n\r\f\v"


def strip(col: Column | str) -> Column:
    """``col`` without leading and trailing white space (tabs and line
    breaks as well as spaces); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def canonical(col: Column | str, spellings: tuple[str, ...]) -> Column:
    """Strip white space, then replace a value equal to a known spelling
    ignoring case by that spelling; other values stay stripped and null
    stays null."""
    c = strip(col)
    low = F.lower(c)
    return reduce(
        lambda acc, s: acc.when(low == F.lit(s.lower()), F.lit(s)),
        spellings[1:],
        F.when(low == F.lit(spellings[0].lower()), F.lit(spellings[0])),
    ).otherwise(c)


def trimmed_lower(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(strip(c))


def nan_to_null(col: Column | str) -> Column:
    """Spark's ``avg`` propagates NaN; analyses treat NaN as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))
