"""Helpers for tasks that read sorted partitions, and for tables kept in shared storage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from staffcast.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the shared work folder and read it back.

    Later steps read the files, so costly work is neither repeated by each
    reader nor lost with an executor.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def runs(frames: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Yield one frame per run of equal keys in a stream sorted by ``key``.

    Only the run being gathered is held, whatever the partition's size.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        keys = frame[key].to_numpy()
        if held and held[-1][key].iloc[-1] != keys[0]:
            yield pd.concat(held) if len(held) > 1 else held[0]
            held = []
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            held.append(frame.iloc[start:end])
            if end < len(keys):
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def spanning_edges(hit: np.ndarray, rows: np.ndarray, cols: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Edges that connect the same nodes as every hit does, fewer than ``size`` of them.

    ``hit[i, j]`` links node ``rows[i]`` with node ``cols[j]``.
    """
    label = np.arange(size)
    edges: list[tuple[int, int]] = []
    for i in np.flatnonzero(hit.any(axis=1)):
        found = np.unique(label[np.append(cols[hit[i]], rows[i])])
        if len(found) > 1:
            edges.extend((int(found[0]), int(x)) for x in found[1:])
            label[np.isin(label, found)] = found[0]
    return edges
