"""Large CSV files read by many tasks.

A file is cut into blocks that end at line ends. Whether a block begins inside a quoted field is
not known yet, so each is first read both ways, which tells how it would leave the reader: inside
a quoted field or not. Following that from block to block settles where each one begins, and with
the number of records begun before it, the position of each of its records. A record that crosses
blocks leaves its parts behind, which are put together in the end.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlake.session import cut_lineage

PARTS = pa.schema([("path", pa.string()), ("position", pa.int64()), ("cells", pa.list_(pa.string())), ("block", pa.int32()), ("part", pa.string())])


def _walk(text: str, inside: bool) -> Iterator[tuple[list[str], int, int]]:
    """The records of a block of whole lines as (fields, first line, line after the last).

    When the block begins inside a quoted field, the first is the rest of that record. The last
    one is a line added after the block, alone or, when the block ends inside a quoted field, with
    the record that is still open.
    """
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(io.StringIO(('"' if inside else "") + text + ("" if text.endswith("\n") else "\n") + "x", newline=""), strict=False)
    start = 0
    for fields in reader:
        yield fields, start, reader.line_num
        start = reader.line_num


def _effect(text: str, inside: bool) -> tuple[int, bool]:
    """How many records begin in a block, and whether it ends inside a quoted field."""
    if '"' not in text:
        return (0, True) if inside else (text.count("\n") + (not text.endswith("\n")), False)
    records, first, last = 0, 0, 0
    for _, first, last in _walk(text, inside):
        records += 1
    still_open = last - first > 1
    # The added line is no record; nor is the rest of one that began earlier.
    return records - (not still_open) - inside, still_open


def _blocks(size: int):
    def cut(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                data, at, n = content.as_buffer().to_pybytes(), 0, 0
                while at < len(data):
                    end = data.find(b"\n", at + size - 1) + 1 or len(data)
                    yield pa.RecordBatch.from_pydict({"path": [path.as_py()], "block": pa.array([n], pa.int32()), "content": [data[at:end]]})
                    at, n = end, n + 1
    return cut


def _effects(read):
    def effects(batches):
        for batch in batches:
            rows = []
            for content, block in zip(batch.column("content"), batch.column("block").to_pylist()):
                text = read(content.as_py(), block == 0)
                rows.append((*_effect(text, False), *_effect(text, True)))
            names = ("begun", "left_open", "begun_inside", "left_open_inside")
            yield pa.RecordBatch.from_arrays([batch.column("path"), batch.column("block"), *map(pa.array, zip(*rows))], ["path", "block", *names])
    return effects


def _records(read, cells, rows_per_batch: int):
    def records(batches):
        for batch in batches:
            for path, block, content, inside, position in zip(*(batch.column(c) for c in ("path", "block", "content", "inside", "begun_before"))):
                text, inside, position = read(content.as_py(), block.as_py() == 0), inside.as_py(), position.as_py()
                lines = io.StringIO(text, newline="").readlines()
                out = []
                for fields, first, last in _walk(text, inside):
                    rest = inside and first == 0
                    position += not rest
                    if first == len(lines):
                        continue  # only the added line
                    part = "".join(lines[first:last]) if rest or last > len(lines) else None
                    out.append((path.as_py(), position, None if part is not None else cells(fields), block.as_py(), part))
                for at in range(0, len(out), rows_per_batch):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out[at:at + rows_per_batch]), PARTS.types)], schema=PARTS)
    return records


def decode_in_blocks(files: DataFrame, size: int, read, cells, rows_per_batch: int) -> DataFrame:
    """One row per record of each file (path, content): path, position and cells.

    ``read`` turns a block's bytes into text (and is told whether the block is a file's first), ``cells``
    a record's fields into cells.
    """
    blocks = files.select("path", "content").mapInArrow(_blocks(size), "path string, block int, content binary")
    blocks = cut_lineage(blocks.repartition("path", "block"))
    effects = blocks.select("path", "block", "content").mapInArrow(
        _effects(read), "path string, block int, begun long, left_open boolean, begun_inside long, left_open_inside boolean")
    # A block either settles where the next one begins, or keeps or flips where it began itself.
    upto = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_order = Window.partitionBy("path").orderBy("block")
    flips = F.sum((F.col("left_open") & ~F.col("left_open_inside")).cast("int")).over(upto)
    settled = F.last(F.when(F.col("left_open") == F.col("left_open_inside"), F.struct(F.col("left_open").alias("open"), F.col("flips"))), ignorenulls=True).over(upto)
    since = F.col("flips") - F.coalesce(F.col("settled.flips"), F.lit(0))
    after = F.coalesce(F.col("settled.open"), F.lit(False)) != (since % 2 == 1)
    begun = F.when(F.col("inside"), F.col("begun_inside")).otherwise(F.col("begun"))
    places = (
        effects.withColumn("flips", flips).withColumn("settled", settled).withColumn("after", after)
        .withColumn("inside", F.coalesce(F.lag("after").over(in_order), F.lit(False)))
        .select("path", "block", "inside", (F.sum(begun).over(upto) - begun).alias("begun_before")))
    found = cut_lineage(blocks.join(places, ["path", "block"]).select("path", "block", "content", "inside", "begun_before").mapInArrow(
        _records(read, cells, rows_per_batch), "path string, position long, cells array<string>, block int, part string"))
    whole = found.where("part is null").select("path", "position", "cells")
    crossing = found.where("part is not null").groupBy("path", "position").agg(F.sort_array(F.collect_list(F.struct("block", "part"))).alias("parts"))

    def join(batches):
        for batch in batches:
            texts = ["".join(p["part"] for p in parts) for parts in batch.column(2).to_pylist()]
            joined = [cells(next(csv.reader(io.StringIO(t, newline=""), strict=False))) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(joined, pa.list_(pa.string()))], ["path", "position", "cells"])

    return whole.unionByName(crossing.mapInArrow(join, "path string, position long, cells array<string>"))
