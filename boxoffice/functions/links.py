"""UTM tags of links and of the city/day/month ``utm_content`` convention."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxoffice.functions.text import strip

UTM_TAGS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"]

#: ``<city letters or hyphens>_<dd>_<mm>``, Latin or Cyrillic, any case.
UTM_CONTENT_PATTERN = r"^([A-Za-zА-Яа-яЁё-]+)_([0-9]{2})_([0-9]{2})$"


def _decode(v: Column) -> Column:
    plus = F.regexp_replace(v, r"\+", " ")
    return F.coalesce(F.try_url_decode(v), plus)


def link_tag(url: Column, tag: str) -> Column:
    """First non-blank percent-decoded value of query parameter ``tag``; '' if none."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    pairs = F.split(query, "&")
    values = F.transform(
        F.filter(pairs, lambda p: F.substring_index(p, "=", 1) == tag),
        lambda p: strip(_decode(F.when(F.instr(p, "=") > 0,
                                       F.substr(p, F.instr(p, "=") + 1))
                                .otherwise(F.lit("")))))
    first = F.try_element_at(F.filter(values, lambda v: v != ""), F.lit(1))
    return F.coalesce(first, F.lit(""))


def link_tags(url: Column) -> dict[str, Column]:
    return {t: link_tag(url, t) for t in UTM_TAGS}


def utm_content_parts(content: Column) -> tuple[Column, Column, Column, Column]:
    """(letters, day, month, valid) of a ``city_dd_mm`` value; letters are not yet canonical."""
    s = strip(content)
    m = s.rlike(UTM_CONTENT_PATTERN)
    day = F.regexp_extract(s, UTM_CONTENT_PATTERN, 2).try_cast("int")
    month = F.regexp_extract(s, UTM_CONTENT_PATTERN, 3).try_cast("int")
    valid = F.coalesce(m & day.between(1, 31) & month.between(1, 12), F.lit(False))
    letters = F.regexp_extract(s, UTM_CONTENT_PATTERN, 1)
    return letters, day, month, valid
