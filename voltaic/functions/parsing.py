"""Text to typed values: wall-clock times, finite numbers, entity URNs.

Every function returns a Column built from Spark's built-in expressions, so
parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, then T or a space, then HH:mm:ss, optional fraction, optional
# Z or +hh:mm / -hh:mm suffix; groups: the date, the time of day.
TIME_SHAPE = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?$"

# Optional sign, digits with an optional point (or a leading point), optional
# exponent.  Rejects nan, inf, 1d, 1,5 and anything else Java would accept.
NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

DOUBLE_MAX = 1.7976931348623157e308
# White space trimmed from text fields: blank, tab, line feed, vertical tab,
# form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim white space of any kind (not just blanks) from both ends."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def wall_clock(c: Column | str) -> Column:
    """Parse time text to a ``timestamp_ntz`` wall clock.

    A trailing ``Z`` or ``±hh:mm`` is dropped, never applied, so the calendar
    date of a reading never moves.  Text of any other shape, or naming an
    impossible instant (month 13, hour 99, 30 February), gives NULL.  One
    pattern both checks the shape and rewrites it to ``date time``.
    """
    t = strip_ws(c)
    local = F.regexp_replace(t, TIME_SHAPE, "$1 $2")
    return F.when(t.rlike(TIME_SHAPE), local.try_cast("timestamp_ntz"))


def finite_number(c: Column | str) -> Column:
    """Parse trimmed decimal text to a finite double, else NULL."""
    t = strip_ws(c)
    v = t.try_cast("double")
    return F.when(t.rlike(NUMBER_SHAPE) & v.between(-DOUBLE_MAX, DOUBLE_MAX), v)


def entity_parts(c: Column | str) -> dict[str, Column]:
    """Split an entity URN into type, room and name.

    ``urn:ngsi-ld:EnergyDevice:<Room>:<Device>`` (exactly five parts) gives the
    room and device name; ``urn:ngsi-ld:Sensor:<Room>_<Kind>`` (exactly four)
    gives the room before the first ``_`` and the rest as name (empty when
    there is no ``_``).  Under three parts everything is ``Unknown``; any other
    shape keeps the type and marks room and name ``Unknown``.
    """
    parts = F.split(_col(c), ":", -1)
    n = F.size(parts)
    kind = F.get(parts, 2)
    p4 = F.get(parts, 3)
    p5 = F.get(parts, 4)
    is_device = (kind == "EnergyDevice") & (n == 5)
    is_sensor = (kind == "Sensor") & (n == 4)
    unknown = F.lit("Unknown")
    etype = F.when(n < 3, unknown).otherwise(kind)
    room = (
        F.when(n < 3, unknown)
        .when(is_device, p4)
        .when(is_sensor, F.substring_index(p4, "_", 1))
        .otherwise(unknown)
    )
    name = (
        F.when(n < 3, unknown)
        .when(is_device, p5)
        .when(is_sensor, F.regexp_extract(p4, r"^[^_]*_(.*)$", 1))
        .otherwise(unknown)
    )
    return {"type": etype, "room": room, "name": name}


def observed_at_text(c: Column | str) -> Column:
    """Render a wall clock as ``yyyy-MM-ddTHH:mm:ss.SSS`` plus a literal Z.

    The Z is the convention of the entity store and its logs; the time it
    carries is local wall clock, not UTC.
    """
    return F.concat(F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z"))
