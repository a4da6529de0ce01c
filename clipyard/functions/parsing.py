"""Typing raw record text: counts, API timestamps and local date-times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number with an optional sign; white space around it is allowed.
COUNT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"

# The leading wall-clock part of an API timestamp; a trailing Z or UTC offset
# is not applied, only dropped, as a zoneless column stores it.
LOCAL_DATETIME_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"

# A whole local date-time in ISO form with an optional fraction.
LOCAL_DATETIME_WHOLE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)$"


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Whether the text is one valid JSON value with only white space around it; false for NULL.

    Spark's JSON functions stop at the end of the first value.  Text left over
    after it is caught by reading the text once inside an array and once inside
    an object: no text can close both early.
    """
    inside_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    inside_object = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string, _corrupt_record string", _STRICT)
    return F.coalesce((F.size(inside_array) == 1) & inside_object["_corrupt_record"].isNull(), F.lit(False))


def parse_count(text: Column) -> Column:
    """BIGINT value of a count text, NULL when it is not a whole number or does not fit."""
    digits = F.regexp_extract(text, COUNT_TEXT, 1)
    return F.nullif(digits, F.lit("")).try_cast("long")


def count_is_valid(text: Column) -> Column:
    """True when non-NULL text is a whole number of any length; NULL for NULL text."""
    return F.when(text.isNotNull(), text.rlike(COUNT_TEXT))


def parse_api_timestamp(text: Column) -> Column:
    """TIMESTAMP_NTZ of text that starts with ``yyyy-MM-ddTHH:mm:ss[.f]``; NULL otherwise."""
    head = F.regexp_extract(text, LOCAL_DATETIME_PREFIX, 1)
    return F.nullif(head, F.lit("")).try_cast("timestamp_ntz")


def parse_local_datetime(text: Column) -> Column:
    """TIMESTAMP_NTZ of an ISO local date-time text (optional fraction); NULL otherwise."""
    whole = F.regexp_extract(text, LOCAL_DATETIME_WHOLE, 1)
    return F.nullif(whole, F.lit("")).try_cast("timestamp_ntz")


def valid_leading_date(text: Column) -> Column:
    """True when the first ten characters are a real calendar date ``yyyy-MM-dd``; NULL for NULL."""
    head = F.substring(text, 1, 10)
    well_formed = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(text.isNotNull(), well_formed & F.try_to_date(head, "yyyy-MM-dd").isNotNull())
