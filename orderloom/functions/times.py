"""Parse and format ISO-8601 dates and timestamps, independently of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](\.[0-9]+)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a date; null unless the text is a valid calendar date in exactly YYYY-MM-DD format."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def written_date(time_text: Column) -> Column:
    """Extract a timestamp's date part, ignoring its UTC offset because orders use the shop's local date."""
    return parse_iso_date(F.substring(time_text, 1, 10))


def epoch_seconds(time_text: Column) -> Column:
    """Convert a timestamp to whole Unix epoch seconds, applying its offset (UTC if absent); null if malformed."""

    def parse_two_digits(position: int) -> Column:
        return F.substring(time_text, position, 2).try_cast("int")

    epoch_day = F.unix_date(F.substring(time_text, 1, 10).try_cast("date")).cast(
        "bigint"
    )
    second_of_day = (
        parse_two_digits(12) * SECONDS_PER_HOUR
        + parse_two_digits(15) * 60
        + parse_two_digits(18)
    )
    sign = F.substring(time_text, -6, 1)
    abs_offset = parse_two_digits(-5) * SECONDS_PER_HOUR + parse_two_digits(-2) * 60
    utc_offset = (
        F.when(sign == "+", abs_offset).when(sign == "-", -abs_offset).otherwise(0)
    )
    return F.when(
        time_text.rlike(_TIMESTAMP_PATTERN),
        epoch_day * SECONDS_PER_DAY + second_of_day - utc_offset,
    )


def format_epoch_hour(epoch_hour: Column) -> Column:
    """Format hours since the Unix epoch as YYYY-MM-DDThh in UTC."""
    date = F.date_from_unix_date(F.floor(epoch_hour / 24).cast("int"))
    return F.concat(
        date.cast("string"),
        F.lit("T"),
        F.lpad(F.pmod(epoch_hour, F.lit(24)).cast("string"), 2, "0"),
    )


def to_month_index(date: Column) -> Column:
    """Convert a date to a month index, where consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def format_month_index(month_index: Column) -> Column:
    """Format an index from :func:`to_month_index` as YYYY-MM."""
    return F.when(
        month_index.isNotNull(),
        F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1),
    )
