"""Reading loosely shaped JSON documents held as Spark variants.

Landed payloads use alternative key names and mixed value types. The helpers here give the
rules the ticket loaders apply to them:

* ``present(x)`` -- the value exists and is "truthy": not null, ``""``, numeric 0, ``false``
  or an empty list or object. Numeric text such as ``"0"`` is a present value.
* ``first_of(a, b, ...)`` -- the first present value.
* ``text``, ``number``, ``integer``, ``flag`` -- typed readings that give NULL when unreadable.

The helpers build Spark SQL expression text over variant expressions and are turned into
columns with :func:`col`. Building the text in Python and handing it to Spark's parser in one
call keeps deep rule trees cheap to construct. ``let`` binds a value once (Spark SQL has no
local binding, so a one-element ``transform`` serves as one); without it a value used several
times would be copied into the plan at each use and nested rules would grow exponentially.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

_names = itertools.count()


def col(sql: str) -> Column:
    """Turn expression text built by these helpers into a column."""
    return F.expr(sql)


def _var() -> str:
    return f"_v{next(_names)}"


def let(value: str, body) -> str:
    """``body(name)`` with ``name`` bound once to ``value``."""
    v = _var()
    return f"try_element_at(transform(array({value}), {v} -> {body(v)}), 1)"


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; NULL when the text is not JSON."""
    return F.try_parse_json(text)


def get(v: str, path: str) -> str:
    """Sub-value at a JSON path (``$.a.b``) as a variant; NULL when missing."""
    return f"try_variant_get({v}, '{path}', 'variant')"


def _kind_of_json(j: str) -> str:
    c = f"substr({j}, 1, 1)"
    return (f"CASE WHEN {j} IS NULL OR {j} = 'null' THEN 'null' "
            f"WHEN {c} = '\"' THEN 'string' WHEN {c} = '{{' THEN 'object' "
            f"WHEN {c} = '[' THEN 'array' WHEN {j} IN ('true', 'false') THEN 'bool' "
            f"ELSE 'number' END")


def kind(x: str) -> str:
    """One of ``null``, ``string``, ``bool``, ``number``, ``object``, ``array``."""
    return let(f"to_json({x})", _kind_of_json)


def _by_kind(x: str, body) -> str:
    """``body(value, kind)`` with both bound once."""
    return let(x, lambda y: let(kind(y), lambda k: body(y, k)))


def _present_json(j: str) -> str:
    c = f"substr({j}, 1, 1)"
    return (f"CASE WHEN {j} IS NULL OR {j} IN ('null', 'false') THEN false "
            f"WHEN {c} = '\"' THEN {j} <> '\"\"' WHEN {c} = '{{' THEN {j} <> '{{}}' "
            f"WHEN {c} = '[' THEN {j} <> '[]' WHEN {j} = 'true' THEN true "
            f"ELSE coalesce(try_cast({j} AS DOUBLE) <> 0, true) END")


def present(x: str) -> str:
    """Python-style truthiness of a JSON value; a missing value is not present."""
    return let(f"to_json({x})", _present_json)


def first_of(*xs: str) -> str:
    """The first present value among ``xs`` (a variant), else NULL."""
    parts = [let(x, lambda y: f"CASE WHEN {present(y)} THEN {y} END") for x in xs]
    return f"coalesce({', '.join(parts)})"


def first_list(*xs: str) -> str:
    """:func:`first_of` for values that mostly are lists: one with a first element is present, without being written as text."""
    parts = [let(x, lambda y: f"CASE WHEN {get(y, '$[0]')} IS NOT NULL OR {present(y)} THEN {y} END") for x in xs]
    return f"coalesce({', '.join(parts)})"


def is_object(x: str) -> str:
    """Whether the value is a JSON object: only those can be read as a struct, which writes none of it as text."""
    return f"(try_variant_get({x}, '$', 'struct<id: variant>') IS NOT NULL)"


def when_object(x: str) -> str:
    """The value when it is a JSON object, else NULL."""
    return let(x, lambda y: f"CASE WHEN {is_object(y)} THEN {y} END")


def text(x: str) -> str:
    """The value as text: strings as they are, others rendered; NULL if null or missing."""
    return f"try_variant_get({x}, '$', 'string')"


def id_text(x: str) -> str:
    """An identifier as text; whole numbers are written without decimals."""
    def body(y, k):
        return (f"CASE WHEN {k} = 'number' THEN coalesce(CAST(try_variant_get({y}, '$', 'bigint') AS STRING), "
                f"try_variant_get({y}, '$', 'string')) "
                f"WHEN {k} IN ('string', 'bool') THEN try_variant_get({y}, '$', 'string') END")
    return _by_kind(x, body)


_DEC = "DECIMAL(38,6)"


def number(x: str) -> str:
    """A decimal reading of a number, numeric text or boolean; NULL when unreadable."""
    def body(y, k):
        return (f"CASE WHEN {k} = 'number' THEN try_variant_get({y}, '$', 'decimal(38,6)') "
                f"WHEN {k} = 'string' THEN try_cast(trim(try_variant_get({y}, '$', 'string')) AS {_DEC}) "
                f"WHEN {k} = 'bool' THEN CAST(IF(try_variant_get({y}, '$', 'boolean'), 1, 0) AS {_DEC}) END")
    return _by_kind(x, body)


def integer(x: str) -> str:
    """An integer reading: numbers truncate, text must be a whole number; NULL otherwise."""
    def body(y, k):
        s = f"trim(try_variant_get({y}, '$', 'string'))"
        return (f"CASE WHEN {k} = 'number' THEN CAST(try_variant_get({y}, '$', 'decimal(38,6)') AS BIGINT) "
                f"WHEN {k} = 'string' THEN CASE WHEN {s} RLIKE '^[+-]?[0-9]+$' THEN try_cast({s} AS BIGINT) END "
                f"WHEN {k} = 'bool' THEN IF(try_variant_get({y}, '$', 'boolean'), 1L, 0L) END")
    return _by_kind(x, body)


def elements(x: str) -> str:
    """The elements of a JSON list as ``array<variant>``; NULL when not a list."""
    return f"try_variant_get({x}, '$', 'array<variant>')"


def flag(x: str, true_texts=("1", "true", "True")) -> str:
    """Flag values written as true, 1 or one of ``true_texts``; anything else is false."""
    texts = ", ".join(f"'{t}'" for t in true_texts)

    def body(y, k):
        s = f"try_variant_get({y}, '$', 'string')"
        return (f"coalesce(CASE WHEN {k} = 'bool' THEN {s} = 'true' "
                f"WHEN {k} = 'number' THEN try_variant_get({y}, '$', 'double') = 1 "
                f"WHEN {k} = 'string' THEN {s} IN ({texts}) END, false)")
    return _by_kind(x, body)
