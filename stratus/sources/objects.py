"""Raw objects in a folder tree, read by name in tasks through Arrow's file systems.

Spark's own file sources skip names that start with '_' or '.'; here every object counts.
Paths may be on a mount that all executors share, or on HDFS, S3 or GCS.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

# Bytes of bodies that a task holds before it hands them on.
BATCH_BYTES = 16 << 20


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or local path, and the path within it.

    A plain path is taken as it is; in a URI, %-escapes stand for characters.
    """
    parts = urlsplit(uri)
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    if parts.scheme == "file":
        return fs.LocalFileSystem(), unquote(uri.removeprefix("file:").removeprefix("//"))
    return fs.FileSystem.from_uri(uri)


def _list(system: fs.FileSystem, folder: str, recursive: bool) -> list[fs.FileInfo]:
    return system.get_file_info(fs.FileSelector(folder, recursive=recursive))


def scan_objects(spark: SparkSession, root: str) -> DataFrame:
    """(path, modified, body) of every object below `root`, bodies as UTF-8 text.

    The driver lists only the entries directly under `root`; tasks list what lies below
    them and then read the objects, dealt out evenly. A root without entries raises.
    """
    system, top = file_system(root)
    entries = [(e.path, e.type == fs.FileType.Directory) for e in _list(system, top.rstrip("/"), False)]
    if not entries:
        raise FileNotFoundError(f"no objects under {root}")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = file_system(root)
        for batch in batches:
            for path, is_folder in batch.itertuples(index=False):
                found = _list(system, path, True) if is_folder else [system.get_file_info(path)]
                files = [f for f in found if f.type == fs.FileType.File]
                yield pd.DataFrame({"path": [f.path for f in files], "modified": np.array([f.mtime_ns // 1000 for f in files], "datetime64[us]")})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = file_system(root)
        for batch in batches:
            rows, held = [], 0
            for path, modified in batch.itertuples(index=False):
                with system.open_input_stream(path, compression=None) as stream:
                    body = stream.read()
                rows.append((path, modified, body.decode("utf-8", "replace")))
                held += len(body)
                if held >= BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=["path", "modified", "body"])
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=["path", "modified", "body"]).astype({"modified": "datetime64[us]"})

    width = spark.sparkContext.defaultParallelism
    listed = spark.createDataFrame(entries, "path string, is_folder boolean").repartition(width)
    paths = listed.mapInPandas(find, "path string, modified timestamp_ntz")
    spread = paths.repartition(max(width, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return spread.mapInPandas(read, "path string, modified timestamp_ntz, body string")
