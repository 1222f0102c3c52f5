"""Helpers that split a table into landing files so a stream sees several
micro-batches, and restart queries from their checkpoints."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq


def land_in_files(data_dir: str, table: str, folder: str, parts: int = 3, copies_from_previous: int = 0) -> list[str]:
    """Write ``table`` ordered by message time into ``parts`` files under
    ``folder`` (file names sort in landing order). Optionally repeat the last
    ``copies_from_previous`` rows of each file at the start of the next one,
    as a replayed landing would. Returns the file paths."""
    t = pq.read_table(f"{data_dir}/{table}.parquet").sort_by([("timestamp", "ascending"), ("offset", "ascending")])
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = t.slice(bounds[i], bounds[i + 1] - bounds[i])
        if copies_from_previous and i > 0:
            prev = t.slice(max(bounds[i] - copies_from_previous, 0), min(copies_from_previous, bounds[i]))
            chunk = pa.concat_tables([prev, chunk])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def hide(paths: list[str], staging: str) -> list[tuple[str, str]]:
    """Move landing files aside; return (hidden, original) pairs."""
    os.makedirs(staging, exist_ok=True)
    moved = []
    for p in paths:
        dest = os.path.join(staging, os.path.basename(p))
        os.replace(p, dest)
        moved.append((dest, p))
    return moved


def reveal(moved: list[tuple[str, str]]) -> None:
    for src, dest in moved:
        os.replace(src, dest)
