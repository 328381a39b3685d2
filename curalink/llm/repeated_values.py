"""Leaves out values that occur in one row only, before they are shuffled.

Values fall into a fixed number of places. Each task marks the places that it meets
once and more than once; marks are merged, and values whose place was met once cannot
have a partner. Values that share a place only let each other through, so nothing that
repeats is ever lost. The map of places has the same size for every input: it leaves out
less as the number of values outgrows it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Places of the map, as a power of two: 16 MB at one bit each.
PLACE_BITS = 27
#: The map is merged in so many segments.
SEGMENTS = 256


def places(values: np.ndarray) -> np.ndarray:
    """The low bits of hashes; the high ones may be alike where lists are sorted and cut."""
    return values & np.int64((1 << PLACE_BITS) - 1)


def is_marked(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (marks[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def mark(marks: np.ndarray, at: np.ndarray) -> None:
    """Marks places given in rising order."""
    if len(at):
        first = np.flatnonzero(np.diff(at >> 3, prepend=-1))
        marks[at[first] >> 3] |= np.bitwise_or.reduceat(np.uint8(1) << (at & 7).astype(np.uint8), first)


def places_met_twice(df: DataFrame, array_col: str) -> np.ndarray:
    """One bit per place: whether at least two values of a column of long arrays fall
    there. The values of an array must differ."""
    size = (1 << PLACE_BITS) // 8

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            found, n = np.unique(places(batch.column(0).flatten().to_numpy()), return_counts=True)
            mark(twice, found[(n > 1) | is_marked(once, found)])
            mark(once, found)
        for segment, own in enumerate(zip(np.split(once, SEGMENTS), np.split(twice, SEGMENTS))):
            yield pa.RecordBatch.from_arrays([pa.array([segment]), *(pa.array([marks.tobytes()]) for marks in own)], ["segment", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, once, twice in zip(*(column.to_pylist() for column in batch.columns)):
                own = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                so_far = merged.get(segment)
                merged[segment] = own if so_far is None else (so_far[0] | own[0], so_far[1] | own[1] | (so_far[0] & own[0]))
        if merged:
            yield pa.RecordBatch.from_arrays([pa.array(list(merged)), pa.array([twice.tobytes() for _, twice in merged.values()])], ["segment", "twice"])

    met = df.select(array_col).mapInArrow(meet, "segment long, once binary, twice binary")
    segments = dict(met.repartition("segment").mapInArrow(merge, "segment long, twice binary").collect())
    return np.frombuffer(b"".join(bytes(segments[i]) for i in sorted(segments)) or bytes(size), np.uint8)


def exploded_repeats(df: DataFrame, array_col: str, value: str, place: str) -> DataFrame:
    """One row per value of a column of long arrays, with its zero-based place in the array
    and the other columns, without most of the values that no other row holds."""
    shared = df.sparkSession.sparkContext.broadcast(places_met_twice(df, array_col))
    others = [f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name != array_col]
    names = [column.split()[0] for column in others]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = batch.column(array_col)
            lengths = np.diff(arrays.offsets.to_numpy())
            values = arrays.flatten().to_numpy()
            kept = np.flatnonzero(is_marked(shared.value, places(values)))
            row = np.repeat(np.arange(len(lengths)), lengths)[kept]
            inside = kept - np.repeat(np.cumsum(lengths) - lengths, lengths)[kept]
            columns = [batch.column(name).take(pa.array(row)) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(values[kept]), pa.array(inside.astype(np.int32))], [*names, value, place])

    return df.mapInArrow(keep, ", ".join([*others, f"{value} long", f"{place} int"]))
