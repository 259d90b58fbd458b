"""JSON texts of any depth, read and written with a stack of their own; numbers keep their digits."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from json.encoder import encode_basestring

_TOKEN = re.compile(r'[ \t\n\r]*(?:([\[\]{},:])|("(?:[^"\\]|\\.)*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?(?![0-9.eE])|NaN|-?Infinity)'
                    r'|(true|false|null))', re.S)
_WORDS = {"true": True, "false": False, "null": None}
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class Digits(str):
    """A number as it is written."""


def plain_number(digits: str) -> int | float:
    try:
        return int(digits)
    except ValueError:
        return float(digits)


def read_json(text: str, number: Callable[[str], object] = Digits):
    """Value of a JSON text; ``number`` reads numbers. Of a repeated key the last value counts. ValueError if malformed."""
    try:
        return json.loads(text, parse_int=number, parse_float=number, parse_constant=number)
    except RecursionError:
        return _read_deep(text, number)


def _read_deep(text: str, number: Callable[[str], object]):
    top: list = []
    # Containers that are open, and the key that waits for its value in each object.
    inside: list[list | dict] = [top]
    keys: list[str | None] = [None]
    at, wanted = 0, "value"
    while len(inside) > 1 or not top:
        token = _TOKEN.match(text, at)
        if not token:
            raise ValueError(f"not JSON from character {at} on")
        at = token.end()
        mark, quoted, digits, word = token.groups()
        holder = inside[-1]
        if mark in ("]", "}") and wanted in ("next", "first") and isinstance(holder, dict) == (mark == "}"):
            inside.pop()
            keys.pop()
            wanted = "next"
        elif mark == "," and wanted == "next":
            wanted = "key" if isinstance(holder, dict) else "value"
        elif mark == ":" and wanted == "colon":
            wanted = "value"
        elif quoted and isinstance(holder, dict) and wanted in ("key", "first"):
            keys[-1], wanted = json.loads(quoted), "colon"
        elif (mark in ("[", "{") or mark is None) and (wanted == "value" or wanted == "first" and isinstance(holder, list)):
            value = ([] if mark == "[" else {}) if mark else json.loads(quoted) if quoted else number(digits) if digits else _WORDS[word]
            if isinstance(holder, dict):
                holder[keys[-1]] = value
            else:
                holder.append(value)
            wanted = "next"
            if mark:
                inside.append(value)
                keys.append(None)
                wanted = "first"
        else:
            raise ValueError(f"not JSON before character {at}")
    if text[at:].strip(" \t\n\r"):
        raise ValueError(f"more text after character {at}")
    return top[0]


def write_json(value, change: Callable[[str, object], object] | None = None, sort_keys: bool = False) -> str:
    """Text of a value that :func:`read_json` gave, without white space between tokens.

    ``change`` is called with the field name and value of everything in an object or list (whose elements have the
    list's name) and returns what to write in its place.
    """
    out: list[str] = []
    # Values still to be written, with their field names; texts without a name are written as they are.
    waiting: list[tuple[str | None, object]] = [("", value)]
    while waiting:
        name, node = waiting.pop()
        if name is None:
            out.append(node)
            continue
        if change is not None:
            node = change(name, node)
        if isinstance(node, dict):
            keys = sorted(node) if sort_keys else list(node)
            waiting.append((None, "}"))
            for key in reversed(keys):
                waiting += [(key, node[key]), (None, f"{encode_basestring(key)}:"), (None, ",")]
            if keys:
                waiting.pop()
            out.append("{")
        elif isinstance(node, list):
            waiting.append((None, "]"))
            for item in reversed(node):
                waiting += [(name, item), (None, ",")]
            if node:
                waiting.pop()
            out.append("[")
        elif isinstance(node, Digits):
            out.append(node)
        else:
            out.append(encode_basestring(node) if isinstance(node, str) else json.dumps(node))
    # Half of a pair can't be stored as UTF-8, only written as an escape.
    return _LONE_SURROGATE.sub(lambda m: f"\\u{ord(m[0]):04x}", "".join(out))
