"""Register downloads as saved to disk: whole files of JSON text.

A file counts only if all of it is one JSON array of objects.  Each file is
checked and cut into the text of its objects in one pass, without building the
whole array; typing the objects is left to Spark's own JSON reader, so it spreads
over all tasks and keeps amounts exact.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cashladder.operators.joins import spread_for_python
from cashladder.schemas import BOND_REGISTER

#: Objects handed to Spark at a time.
BATCH_OBJECTS = 1000
_SPACE = " \t\n\r"


class UnreadableFile(ValueError):
    """Why a saved download can't be used."""


def _no_constant(name: str):
    raise UnreadableFile(f"{name} is not JSON")


def _skip(body: str, at: int) -> int:
    while at < len(body) and body[at] in _SPACE:
        at += 1
    return at


def object_spans(body: str) -> list[tuple[int, int]]:
    """Where each object of a JSON array starts and ends; raises :class:`UnreadableFile` for any other text."""
    decoder = json.JSONDecoder(parse_constant=_no_constant, parse_float=str, parse_int=str)
    at, spans = _skip(body, 0), []
    if body[at : at + 1] != "[":
        raise UnreadableFile("not a JSON array")
    at = _skip(body, at + 1)
    more = body[at : at + 1] != "]"
    while more:
        if at == len(body):
            raise UnreadableFile("cut off")
        try:
            value, end = decoder.raw_decode(body, at)
        except json.JSONDecodeError as error:
            raise UnreadableFile(f"bad JSON or cut off: {error.msg}") from error
        except RecursionError as error:
            raise UnreadableFile("nested too deeply") from error
        if not isinstance(value, dict):
            raise UnreadableFile("an element is not an object")
        spans.append((at, end))
        at = _skip(body, end)
        more = body[at : at + 1] == ","
        at = _skip(body, at + 1) if more else at
    if body[at : at + 1] != "]":
        raise UnreadableFile("cut off" if at == len(body) else "bad JSON between elements")
    if _skip(body, at + 1) != len(body):
        raise UnreadableFile("text after the array")
    return spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, saved, body in zip(batch.column("file_name").to_pylist(), batch.column("saved_at"), batch.column("body"), strict=True):
            text = body.as_py() or ""
            try:
                spans, problem = object_spans(text), None
            except UnreadableFile as error:
                spans, problem = [], str(error)
            for k in range(0, max(1, len(spans)), BATCH_OBJECTS):
                own = [text[i:j] for i, j in spans[k : k + BATCH_OBJECTS]] or [None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(own), pa.string()), pa.array([saved.as_py()] * len(own), batch.schema.field("saved_at").type), pa.array(own, pa.string()), pa.array([problem] * len(own), pa.string())],
                    ["file_name", "saved_at", "object", "problem"],
                )


def cut_downloads(saved: DataFrame) -> DataFrame:
    """The text of every object of every readable file; one row without an object for an empty or unreadable file.

    Columns ``file_name``, ``saved_at``, ``object`` and ``problem`` (why the file is unreadable).
    """
    files = spread_for_python(saved.select("file_name", "saved_at", "body"), "file_name")
    return files.mapInArrow(_cut, "file_name string, saved_at timestamp, object string, problem string")


def downloaded_register(objects: DataFrame) -> DataFrame:
    """Register rows of the cut downloads, with ``file_name``; ``fetched_at`` is the time the file was saved."""
    members = StructType([f for f in BOND_REGISTER.fields if f.name != "fetched_at"])
    typed = objects.where("object is not null").select("file_name", F.col("saved_at").alias("fetched_at"), F.from_json("object", members).alias("bond"))
    return typed.select("file_name", "fetched_at", "bond.*").select(*[f.name for f in BOND_REGISTER.fields], "file_name")


def unreadable_downloads(objects: DataFrame) -> DataFrame:
    """Files that can't be used, with the reason."""
    return objects.where("problem is not null").select("file_name", "saved_at", F.col("problem").alias("reason"))
