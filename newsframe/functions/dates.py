"""Publication date parsing as column expressions.

Feeds write dates as RFC 822 text (``Tue, 03 Mar 2026 23:47:19 GMT``) or ISO 8601
(``2026-03-03T04:46:36Z``). Both are parsed into a UTC wall-clock timestamp
without time zone; anything else, or an impossible date, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RFC822 = (
    r"^(?:[A-Za-z]{3},?\s+)?([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})\s+"
    r"([0-9]{2}):([0-9]{2}):([0-9]{2})\s+(GMT|UTC|Z|[+-][0-9]{4})$"
)
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})$"
# English month abbreviations in calendar order.
_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _int(text: Column) -> Column:
    return text.try_cast("int")


def _offset_minutes(zone: Column) -> Column:
    """Minutes east of UTC of GMT, UTC, Z, +hhmm or +hh:mm."""
    digits = F.regexp_replace(zone, ":", "")
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hm = _int(F.substring(digits, 2, 2)) * 60 + _int(F.substring(digits, 4, 2))
    return F.when(zone.isin("GMT", "UTC", "Z"), F.lit(0)).otherwise(sign * hm)


def parse_pubdatetime(raw: Column) -> Column:
    """UTC timestamp (without time zone) of RFC 822 or ISO 8601 date text, else NULL."""
    text = F.regexp_replace(raw, r"^\s+|\s+$", "")
    is_rfc = text.rlike(_RFC822)
    is_iso = text.rlike(_ISO)

    def part(i_rfc: int, i_iso: int) -> Column:
        return F.when(is_rfc, F.regexp_extract(text, _RFC822, i_rfc)).otherwise(F.regexp_extract(text, _ISO, i_iso))

    rfc_month = F.nullif(F.array_position(F.array(*map(F.lit, _MONTHS)), F.lower(F.regexp_extract(text, _RFC822, 2))), F.lit(0)).cast("int")
    month = F.when(is_rfc, rfc_month).otherwise(_int(F.regexp_extract(text, _ISO, 2)))
    wall = F.try_make_timestamp_ntz(
        years=_int(part(3, 1)), months=month, days=_int(part(1, 3)),
        hours=_int(part(4, 4)), mins=_int(part(5, 5)), secs=_int(part(6, 6)),
    )
    minutes = _offset_minutes(part(7, 7))
    return F.when(is_rfc | is_iso, wall - F.make_dt_interval(mins=minutes))
