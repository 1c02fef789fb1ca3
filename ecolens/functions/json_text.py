"""Cleaning JSON events as text, so that all that is not cleaned stays as it came.

Parsing and writing an event again would lose repeated keys and digits of long numbers.
These functions only find where members start and end, and join their text anew. They run
in Python tasks, on events that the cleaning rules have already accepted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from json.decoder import JSONDecoder, scanstring

import pyarrow as pa

_skip = re.compile(r"[ \t\n\r]*").match
_value = JSONDecoder(strict=False, parse_int=str, parse_float=str).raw_decode
KINDS = {"{": "object", "[": "array", '"': "string", "t": "boolean", "f": "boolean", "n": "null"}


def members(text: str, start: int) -> Iterator[tuple[str, int, int, int]]:
    """The members of the object at ``start``: key, and where the key starts and the value starts and ends."""
    at = _skip(text, start + 1).end()
    while text[at] != "}":
        begin = at
        key, at = scanstring(text, at + 1, False)
        value = _skip(text, _skip(text, at).end() + 1).end()
        end = _value(text, value)[1]
        yield key, begin, value, end
        at = _skip(text, end).end()
        if text[at] == ",":
            at = _skip(text, at + 1).end()


def cleaned_event(line: str) -> str:
    """The event with ``actor_login`` and ``repo_name`` at its top and without an idle ``gravatar_id``.

    Where a key repeats, the last one says what the login or name is.
    """
    kept, lifted = [], {"actor_login": "null", "repo_name": "null"}
    for key, begin, value, end in members(line, _skip(line, 0).end()):
        text = line[begin:end]
        if key in ("actor", "repo") and line[value] == "{":
            inner = [(k, line[b:e], line[v:e]) for k, b, v, e in members(line, value)]
            source, target = ("login", "actor_login") if key == "actor" else ("name", "repo_name")
            lifted[target] = next((v for k, _, v in reversed(inner) if k == source), "null")
            rest = [t for k, t, v in inner if key == "repo" or k != "gravatar_id" or v not in ('""', "null")]
            if len(rest) < len(inner):
                text = f"{line[begin:value]}{{{','.join(rest)}}}"
        if key not in lifted:
            kept.append(text)
    return "{" + ",".join([*kept, *(f'"{k}":{v}' for k, v in lifted.items())]) + "}"


def fields(line: str) -> tuple[str | None, set[tuple[str, str, str]]]:
    """The event's type, and parent, name and JSON kind of its fields, down to one level below its top."""
    kind, found = None, set()
    for key, _, value, end in members(line, _skip(line, 0).end()):
        found.add(("", key, KINDS.get(line[value], "number")))
        if key == "type":
            kind = _value(line, value)[0] if line[value] == '"' else None
        if line[value] == "{":
            found |= {(key, k, KINDS.get(line[v], "number")) for k, _, v, _ in members(line, value)}
    return kind, found


def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function from ``file_path, line`` to ``file_path, event``."""
    for batch in batches:
        events = pa.array([_or_none(cleaned_event, t) for t in batch.column("line").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("file_path"), events], ["file_path", "event"]).filter(
            events.is_valid())


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function from events to counts of their fields, added up within a batch."""
    names = ["event_type", "parent", "field", "events", "nulls", "kinds"]
    for batch in batches:
        counts: dict[tuple, list] = {}
        for text in batch.column(0).to_pylist():
            kind, found = _or_none(fields, text) or (None, set())
            by_field: dict[tuple, set] = {}
            for parent, field, value in found:
                by_field.setdefault((kind, parent, field), set()).add(value)
            for key, kinds in by_field.items():
                n = counts.setdefault(key, [0, 0, set()])
                n[0] += 1
                n[1] += "null" in kinds
                n[2] |= kinds
        rows = [(*key, n, nulls, sorted(kinds)) for key, (n, nulls, kinds) in counts.items()]
        types = [pa.string()] * 3 + [pa.int64()] * 2 + [pa.list_(pa.string())]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def _or_none(function: Callable, text: str):
    """None for a text that Spark's parser accepts and JSON does not, such as one in single quotes."""
    try:
        return function(text)
    except (ValueError, IndexError, RecursionError):
        return None
