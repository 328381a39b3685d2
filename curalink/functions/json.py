"""Recursive key search in JSON documents, in document order.

Spark's JSON path has no recursive descent that keeps document order
(``$..key`` is unsupported and variant functions sort object keys), so this is
a Python UDF: each document is parsed once and searched for several keys at the
same time.

Walk rule, for a key K: at each object member whose key is K, emit its value
(a string as is, anything else as compact JSON text), then descend into the
member's value if it is an object, or into each element if it is an array;
array elements that are themselves arrays are skipped, and a top-level array
yields nothing.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructField, StructType

from curalink.functions.text import col_of
from curalink.session import ship_package


class _Object(list):
    """An object as its (key, value) members in document order, duplicates kept."""


class _Number(str):
    """A number kept as its source text."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def parse_json(text: str | None):
    """Parses strict JSON keeping member order, duplicate keys and number text;
    None when the text is not JSON."""
    if text is None:
        return None, False
    try:
        return (
            json.loads(
                text,
                object_pairs_hook=_Object,
                parse_float=_Number,
                parse_int=_Number,
                parse_constant=_reject_constant,
            ),
            True,
        )
    except (ValueError, RecursionError):
        return None, False


def _scalar_text(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    return {True: "true", False: "false", None: "null"}[value]


def to_json_text(value) -> str:
    """Compact JSON text of a parsed value, however deeply nested."""
    out: list[str] = []
    pending: list[tuple[bool, object]] = [(False, value)]  # (already text, item), last first
    while pending:
        is_text, item = pending.pop()
        if is_text:
            out.append(item)
        elif isinstance(item, _Object):
            parts = [(True, "{")]
            for i, (key, member) in enumerate(item):
                parts += [(True, ("," if i else "") + json.dumps(key, ensure_ascii=False) + ":"), (False, member)]
            pending += reversed([*parts, (True, "}")])
        elif isinstance(item, list):
            parts = [(True, "[")]
            for i, member in enumerate(item):
                parts += [(True, ","), (False, member)] if i else [(False, member)]
            pending += reversed([*parts, (True, "]")])
        else:
            out.append(_scalar_text(item))
    return "".join(out)


# Half of a surrogate pair stands for no character and cannot be stored as UTF-8.
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _emit(value) -> str:
    is_plain = isinstance(value, str) and not isinstance(value, _Number)
    return _LONE_SURROGATE.sub("\ufffd", value if is_plain else to_json_text(value))


def find_all(doc, keys: Sequence[str]) -> dict[str, list[str]]:
    """Values under each key, in document order, following the walk rule."""
    wanted = set(keys)
    found: dict[str, list[str]] = {k: [] for k in keys}
    # Explicit stack of member iterators, so deep documents do not recurse.
    if not isinstance(doc, _Object):
        return found
    stack = [iter(doc)]
    while stack:
        member = next(stack[-1], None)
        if member is None:
            stack.pop()
            continue
        key, value = member
        if key in wanted:
            found[key].append(_emit(value))
        if isinstance(value, _Object):
            stack.append(iter(value))
        elif isinstance(value, list):
            # Members of the array's object elements, in order; other elements are skipped.
            stack.append(m for item in value if isinstance(item, _Object) for m in item)
    return found


def has_key_anywhere(doc, key: str) -> bool:
    """True when some object at any depth, arrays of arrays included, has the key."""
    stack = [doc]
    while stack:
        node = stack.pop()
        if isinstance(node, _Object):
            for k, v in node:
                if k == key:
                    return True
                stack.append(v)
        elif isinstance(node, list):
            stack.extend(node)
    return False


def all_strings(doc) -> list[str]:
    """Every string value at any depth, each once; member names are not values."""
    found: dict[str, None] = {}
    stack = [doc]
    while stack:
        node = stack.pop()
        if isinstance(node, _Object):
            stack.extend(value for _, value in node)
        elif isinstance(node, list):
            stack.extend(node)
        elif isinstance(node, str) and not isinstance(node, _Number):
            found[_emit(node)] = None
    return list(found)


def _per_document(parse: Callable[[str | None], object], returns: DataType | str) -> Callable[[Column], Column]:
    """A column function that calls parse once for each document.

    Rows go to Python in small batches, not in Arrow batches of thousands of documents, so
    memory does not depend on the size of a partition. Spark may repeat a deterministic
    function for a filter on its result, which would parse every document twice."""
    ship_package()
    return F.udf(parse, returns, useArrow=False).asNondeterministic()


def json_strings(doc: Column | str) -> Column:
    """array<string> of the distinct string values of a document; null for text that
    is not JSON."""
    def strings(body: str | None) -> list[str] | None:
        parsed, ok = parse_json(body)
        return all_strings(parsed) if ok else None

    return _per_document(strings, "array<string>")(col_of(doc))


def named_lists(doc, name_key: str, path: Sequence[str]) -> list[tuple[str, list[str]]]:
    """For every object with a string under name_key, at any depth: that string, and the
    strings in the array found along a path of members. Of equal members the last counts."""
    is_text = lambda value: isinstance(value, str) and not isinstance(value, _Number)
    found, stack = [], [doc]
    while stack:
        node = stack.pop()
        if isinstance(node, _Object):
            stack.extend(value for _, value in node)
            name = dict(node).get(name_key)
            if is_text(name):
                for member in path:
                    node = dict(node).get(member) if isinstance(node, _Object) else None
                items = node if isinstance(node, list) and not isinstance(node, _Object) else []
                found.append((_emit(name), [_emit(item) for item in items if is_text(item)]))
        elif isinstance(node, list):
            stack.extend(node)
    return found


def json_named_lists(doc: Column | str, name_key: str, path: Sequence[str]) -> Column:
    """array<struct<name, items>> as found by named_lists; null for text that is not JSON."""
    def lists(body: str | None) -> list[tuple[str, list[str]]] | None:
        parsed, ok = parse_json(body)
        return named_lists(parsed, name_key, path) if ok else None

    return _per_document(lists, "array<struct<name:string,items:array<string>>>")(col_of(doc))


def json_key_values(doc: Column | str, keys: Sequence[str], presence: Sequence[str] = ()) -> Column:
    """struct(valid, <key>: array<string> per key, has_<key>: boolean per
    presence key). For text that is not JSON, valid is false and the rest null."""
    keys = list(keys)
    presence = list(presence)
    fields = [StructField("valid", BooleanType())]
    fields += [StructField(k, ArrayType(StringType())) for k in keys]
    fields += [StructField(f"has_{k}", BooleanType()) for k in presence]
    schema = StructType(fields)

    def walk(body: str | None) -> tuple:
        parsed, ok = parse_json(body)
        if not ok:
            return (False, *([None] * (len(keys) + len(presence))))
        found = find_all(parsed, keys)
        return (True, *(found[k] for k in keys), *(has_key_anywhere(parsed, k) for k in presence))

    return _per_document(walk, schema)(col_of(doc))
