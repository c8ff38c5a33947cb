"""Regex patterns and helpers for parsing sshd syslog lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from knockwatch.functions.text import whole_number

# Patterns for the syslog header (host, message), redundant messages that would double-count a
# login, and login attempts (user, address, port), in matching order.
IPV4_PATTERN = r"(\d{1,3}(?:\.\d{1,3}){3})"
HEADER_PATTERN = r"^\w{3}\s+\d+\s[\d:]+\s(\S+)\ssshd\[\d+\]:\s(.*)$"
REDUNDANT_MESSAGE_PATTERN = r"message repeated \d+ times|authentication failure"
ATTEMPT_PATTERNS = {
    "failed": rf"Failed password for (?:invalid user\s+)?(\S+)\s+from\s+{IPV4_PATTERN}\s+port\s+(\d+)",
    "accepted": (
        rf"Accepted password for (?:invalid user\s+)?(\S+)\s+from\s+{IPV4_PATTERN}\s+port\s+(\d+)"
    ),
    "invalid_user": rf"Invalid user\s+(\S+)\s+from\s+{IPV4_PATTERN}",
}
HOST_GROUP, MESSAGE_GROUP = 1, 2
USER_GROUP, ADDRESS_GROUP, PORT_GROUP = 1, 2, 3

# Substrings that these patterns require; prefiltering on them is much cheaper than a regex match.
REPEAT_KEYWORD = "message repeated"
PAM_KEYWORD = "authentication failure"
STATUS_KEYWORDS = {
    "failed": "Failed password",
    "accepted": "Accepted password",
    "invalid_user": "Invalid user",
}

# The repeat count that syslog emits when it collapses identical lines.
REPEAT_COUNT_PATTERN = r"^message repeated (\d{1,9}) times"

# Syslog timestamps have no year; only the intervals between them matter.
TIMESTAMP_PATTERN = r"^\w{3}\s+\d+\s\d+:\d+:\d+(?=\s)"
STRICT_TIMESTAMP_PATTERN = r"^\w{3}\s+[0-9]+\s[0-9]{2}:[0-9]{2}:[0-9]{2}(?=\s)"
MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
NOMINAL_YEAR = 2018

# The prefix (timestamp, host) of any sshd line, regardless of its message.
TIMESTAMP_HOST_PATTERN = r"^(\w{3}\s+\d+\s[\d:]+)\s(\S+)\ssshd\[\d+\]:\s"
HOST_CAPTURE_GROUP = 2

# Enable Unicode character classes and treat only line feeds as line terminators.
_REGEX_FLAGS = "(?Ud)"


def contains_pattern(text: Column, pattern: str) -> Column:
    """Return whether `pattern` matches anywhere in `text`."""
    return text.rlike(_REGEX_FLAGS + pattern)


def extract_group(text: Column, pattern: str, group: int) -> Column:
    """Extract a capture group from the first match, or '' if there is no match."""
    return F.regexp_extract(text, _REGEX_FLAGS + pattern, group)


def extract_timestamp_parts(line: Column, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Split a line's timestamp into a string array of month name, day, hour, minute and second."""
    return F.split(extract_group(line, pattern, 0), _REGEX_FLAGS + r"[\s:]+")


def timestamp_from_parts(parts: Column, year: Column | int = NOMINAL_YEAR) -> Column:
    """Convert `extract_timestamp_parts` output to a UTC timestamp in `year`; null if invalid."""
    month = F.find_in_set(F.get(parts, 0), F.lit(MONTHS))
    day, hour, minute, second = (
        whole_number(F.get(parts, index)).try_cast("int") for index in range(1, 5)
    )
    no_leap_second = F.when(second < 60, second)
    return F.try_make_timestamp(
        F.lit(year), month, day, hour, minute, no_leap_second, F.lit("UTC")
    )
