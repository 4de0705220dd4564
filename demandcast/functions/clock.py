"""Time-of-day expressions: ``hour:minute`` parsing, 15-minute slots and cyclical encodings."""

from __future__ import annotations

import json

from demandcast.config import CALENDAR, Calendar
from demandcast.functions.sql import text

SLOTS_PER_DAY = 96
SLOTS_PER_HOUR = 4
PERIODS = {"slot": SLOTS_PER_DAY, "hour": 24, "minute": 60}
TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"


def is_valid_time(value: str) -> str:
    """Check that the string is exactly a valid ``hour:minute``, with one or two digits in each part."""
    return f"({value} RLIKE {text(TIME_PATTERN)})"


def _part(value: str, digits: str, limit: int) -> str:
    """Parse one or two digits as an integer below ``limit``, enforcing the ``is_valid_time`` rule with a single cast.

    Wrapping the input in two extra digits makes signs and whitespace fail the cast. The parsed value then indexes a
    lookup array of the allowed numbers.
    """
    number_by_index = {
        int(f"1{number:0{width}}"): number
        for number in range(limit)
        for width in (1, 2)
    }
    lookup = f"from_json('{json.dumps([number_by_index.get(index) for index in range(max(number_by_index) + 1)])}', 'array<int>')"
    error_expr = (
        f"raise_error(concat('Malformed time of day: ', coalesce({value}, 'NULL')))"
    )
    return f"coalesce(get({lookup}, int(try_cast(concat('1', {digits}, '0') AS INT) DIV 10)), {error_expr})"


def parse_hour(value: str) -> str:
    """Parse the hour (0 to 23). Malformed input fails the job."""
    return _part(
        value, f"substring({value}, 1, instr({value}, ':') - 1)", PERIODS["hour"]
    )


def parse_minute(value: str) -> str:
    """Parse the minute (0 to 59). Malformed input fails the job."""
    return _part(
        value, f"substring({value}, instr({value}, ':') + 1)", PERIODS["minute"]
    )


def to_slot(hour: str, minute: str) -> str:
    return f"({SLOTS_PER_HOUR} * {hour} + int({minute} DIV {60 // SLOTS_PER_HOUR}))"


def cyclical_encoding(unit: str) -> dict[str, str]:
    """Encode the ``slot``, ``hour`` or ``minute`` column as sine and cosine, so that the period wraps around."""
    angle = f"2 * pi() * {unit} / {PERIODS[unit]}"
    return {f"{unit}_sin": f"sin({angle})", f"{unit}_cos": f"cos({angle})"}


def collect_by_time(unit: str, value: str) -> str:
    """Aggregate one value per ``slot`` or ``hour`` into an array indexed by that unit. Missing entries are NULL."""
    indices = f"sequence(0, {PERIODS[unit] - 1})"
    value_map = f"map_from_entries(collect_list(struct({unit}, {value})))"
    return f"map_values(map_zip_with(map_from_arrays({indices}, {indices}), {value_map}, (at, place, held) -> held))"


def to_timestamp_ntz(
    day: str, hour: str, minute: str, calendar: Calendar = CALENDAR
) -> str:
    """Convert a day number and time of day to a timestamp without time zone."""
    midnight = f"TIMESTAMP_NTZ '{calendar.reference_date.isoformat()} 00:00:00'"
    return f"({midnight} + make_dt_interval({day} - {calendar.reference_day}, {hour}, {minute}))"
