"""Dates and times: reading mixed layouts, Moscow wall clock, named periods and calendars."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Moscow"

_ISO = (r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2}))?(?:[.,]\d+)?"
        r"\s*(Z|z|[+-]\d{2}(?::?\d{2})?)?$")
_DMY_HM = r"^(\d{1,2})\.(\d{1,2})\.(\d{4})[ T](\d{1,2}):(\d{2})(?::(\d{2}))?$"
_DMY = r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$"
_YMD = r"^(\d{4})-(\d{2})-(\d{2})$"


def _ts(y, mo, d, h, mi, s) -> Column:
    return F.try_make_timestamp_ntz(y.cast("int"), mo.cast("int"), d.cast("int"),
                                     h.cast("int"), mi.cast("int"),
                                     F.coalesce(F.nullif(s, F.lit("")), F.lit("0")).cast("decimal(8,6)"))


def _zone(off: Column) -> Column:
    """Offset text to a zone id: ``Z`` and none are UTC, ``+0300`` and ``+03`` become ``+03:00``."""
    o = F.upper(off)
    return (F.when((o == "") | (o == "Z"), F.lit("UTC"))
            .otherwise(F.regexp_replace(F.regexp_replace(o, ":", ""),
                                        r"^([+-]\d{2})(\d{2})?$", "$1:$2")))


def _let(value: Column, body) -> Column:
    return F.try_element_at(F.transform(F.array(value), body), F.lit(1))


def _local_from_clean(s: Column, zone: str) -> Column:
    def g(p, i):
        return F.regexp_extract(s, p, i)

    # Text that matches has these parts at fixed places, where they are read without matching it again.
    seconds = F.when(s.substr(17, 1) == ":", s.substr(18, 2)).otherwise("")
    iso = _ts(s.substr(1, 4), s.substr(6, 2), s.substr(9, 2), s.substr(12, 2), s.substr(15, 2), seconds)
    dmy_hm = _ts(g(_DMY_HM, 3), g(_DMY_HM, 2), g(_DMY_HM, 1), g(_DMY_HM, 4), g(_DMY_HM, 5),
                 g(_DMY_HM, 6))
    dmy = _ts(g(_DMY, 3), g(_DMY, 2), g(_DMY, 1), F.lit("0"), F.lit("0"), F.lit("0"))
    ymd = _ts(g(_YMD, 1), g(_YMD, 2), g(_YMD, 3), F.lit("0"), F.lit("0"), F.lit("0"))
    is_iso = s.rlike(_ISO)
    wall = (F.when(is_iso, iso).when(s.rlike(_DMY_HM), dmy_hm)
            .when(s.rlike(_DMY), dmy).when(s.rlike(_YMD), ymd))
    src = F.when(is_iso, _zone(g(_ISO, 7))).otherwise(F.lit("UTC"))
    return F.convert_timezone(src, F.lit(zone), wall)


def local_time(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Read a time in any accepted layout and give it as wall-clock time in ``zone``.

    Accepted: ISO 8601 with ``T`` or a space, optional seconds, fraction and offset or ``Z``;
    ``dd.MM.yyyy HH:mm[:ss]``; ``dd.MM.yyyy``; ``yyyy-MM-dd``. Text with an offset is
    converted from it; text without one is UTC. Fractions are cut off. Otherwise NULL.
    """
    return _let(F.trim(text), lambda s: _local_from_clean(s, zone))


def utc_millis_to_local(ms: Column, zone: str = LOCAL_ZONE) -> Column:
    """Epoch milliseconds (text or number) as wall-clock time in ``zone``."""
    micros = ms.try_cast("bigint") * 1000
    utc_wall = F.timestamp_micros(micros).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def _date_of(y, m, d) -> Column:
    return F.try_make_timestamp_ntz(y.cast("int"), m.cast("int"), d.cast("int"),
                                    F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)")).cast("date")


#: Date layouts by name, each a regular expression with year, month and day groups.
DATE_LAYOUTS = {
    "yyyy-MM-dd": (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", (1, 2, 3)),
    "d.M.yyyy": (r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$", (3, 2, 1)),
    "d/M/yyyy": (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", (3, 2, 1)),
    "M/d/yyyy": (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", (3, 1, 2)),
}


def clean_date(text: Column, layouts=("yyyy-MM-dd", "d.M.yyyy", "d/M/yyyy", "M/d/yyyy")) -> Column:
    """The first layout that reads the trimmed text as a real date, else NULL."""
    s = F.trim(text)
    tries = []
    for name in layouts:
        pat, (yi, mi, di) = DATE_LAYOUTS[name]
        tries.append(F.when(s.rlike(pat), _date_of(F.regexp_extract(s, pat, yi),
                                                     F.regexp_extract(s, pat, mi),
                                                     F.regexp_extract(s, pat, di))))
    return F.coalesce(*tries)


def strict_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` exactly (two-digit month and day), else NULL."""
    pat = r"^(\d{4})-(\d{2})-(\d{2})$"
    return F.when(text.rlike(pat), _date_of(F.regexp_extract(text, pat, 1),
                                            F.regexp_extract(text, pat, 2),
                                            F.regexp_extract(text, pat, 3)))


def event_date_text(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Date of an ISO date, ISO date-time (offset converts to ``zone``, none is UTC) or dd.MM.yyyy."""
    return local_time(text, zone).cast("date")


def period_range(period: str, as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Inclusive date range of a named period relative to ``as_of``.

    today, yesterday, last_7_days and last_30_days (both end on as_of), this_month,
    last_month, ``YYYY-MM`` and ``YYYY-MM-DD``. Anything else raises ``ValueError``.
    """
    if period == "today":
        return as_of, as_of
    if period == "yesterday":
        d = as_of - dt.timedelta(days=1)
        return d, d
    if period == "last_7_days":
        return as_of - dt.timedelta(days=6), as_of
    if period == "last_30_days":
        return as_of - dt.timedelta(days=29), as_of
    if period == "this_month":
        return as_of.replace(day=1), as_of
    if period == "last_month":
        end = as_of.replace(day=1) - dt.timedelta(days=1)
        return end.replace(day=1), end
    if re.fullmatch(r"\d{4}-\d{2}", period):
        start = dt.date(int(period[:4]), int(period[5:]), 1)
        nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return start, nxt - dt.timedelta(days=1)
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", period):
        d = dt.date.fromisoformat(period)
        return d, d
    raise ValueError(f"unknown period: {period!r}")


def calendar_columns(date_col: Column) -> dict[str, Column]:
    """Week (Sunday-start, 0 to 53), month, quarter and weekend flag of a date."""
    dow = F.dayofweek(date_col)  # 1 = Sunday ... 7 = Saturday
    return {
        "week": F.floor((F.dayofyear(date_col) + 7 - dow) / 7).cast("int"),
        "month": F.month(date_col),
        "quarter": F.quarter(date_col),
        "is_weekend": dow.isin(1, 7),
    }
