"""Date and timestamp expressions that are independent of the session and system time zones."""

from datetime import date

from lanecost.functions.columns import Sql

SECONDS_PER_DAY = 86_400

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS = ":[0-5][0-9](?:[.][0-9]+)?"
_OFFSET = "[+-](?:0[0-9]|1[0-4]):[0-5][0-9]"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE}(?:[ T]{_HOUR_MINUTE}(?:{_SECONDS})?(?:Z|{_OFFSET})?)? *\z"
)


def parse_timestamp(text: Sql) -> Sql:
    """Parse an ISO-8601 string as a second-precision ``timestamp_ntz``, returning null for invalid input.

    Date-only values map to midnight, fractional seconds are truncated and offsets up to 14:59 are converted to UTC.
    Spark's cast also accepts partial dates such as ``2018-07``, so the format is validated first.
    """
    local_ts = f"try_cast(left({text}, if(substr({text}, 17, 1) = ':', 19, 16)) AS timestamp_ntz)"
    has_offset = f"octet_length({text}) > 21 AND {text} RLIKE '[+-]..:'"
    offset = f"try_cast(right(rtrim({text}), 6) AS interval hour to minute)"
    return f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', if({has_offset}, {local_ts} - {offset}, {local_ts}), NULL)"


def midnight(day: date) -> Sql:
    """Return a ``timestamp_ntz`` literal for the start of the given day."""
    return f"timestamp_ntz'{day.isoformat()}'"


def floor_days(start: Sql, end: Sql) -> Sql:
    """Return elapsed 24-hour days between second-precision timestamps, rounded down: minus one hour gives -1."""
    return f"floor(bigint(({end}) - ({start})) / {SECONDS_PER_DAY})"


def month_start(timestamp: Sql) -> Sql:
    """Return the first day of the calendar month."""
    return f"trunc(date({timestamp}), 'month')"


def month_label(timestamp: Sql) -> Sql:
    """Format the calendar month as ``yyyy-MM``."""
    return f"substring_index(string(date({timestamp})), '-', 2)"


def month_number(timestamp: Sql) -> Sql:
    """Return a month index in which consecutive calendar months differ by one."""
    return f"(year({timestamp}) * 12 + month({timestamp}))"
