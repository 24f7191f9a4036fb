"""Raw objects of a folder tree as a Spark data source, for batches and for streams.

    spark.dataSource.register(RawObjects)
    spark.read.format("raw_objects").load(root)
    spark.readStream.format("raw_objects").option("listings", folder).load(root)

Each object is one row: its key (the path below the root), when it was modified, and its body
as UTF-8 text. Every object counts, whatever its name. Spark's own file stream skips names that
start with '_' or '.', and forgets or skips objects that turn up with an old time.

A stream records what it finds: each listing names the objects that no listing before it has,
and is stored in the folder `listings`. An offset is a number of listings. A restart therefore
reads the same objects again for a batch that was not finished, and no others twice. An object
is read once; changed content needs a new name. The planning process holds the names of all
objects, like Spark's file stream; their bodies are only read in tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from stratus.sources.objects import BATCH_BYTES, file_system

ROWS = pa.schema([("key", pa.string()), ("modified", pa.timestamp("us")), ("body", pa.string())])
# Times in microseconds.
LISTED = pa.schema([("key", pa.string()), ("modified", pa.int64()), ("size", pa.int64())])
# A task reads up to this many bytes or objects.
TASK_BYTES = 128 << 20
TASK_OBJECTS = 10_000


class Objects(InputPartition):
    """Objects that one task reads, as (key, modified)."""

    def __init__(self, items: list[tuple]):
        self.items = items


def find_objects(root: str) -> list[dict]:
    """Key, time and size of every object below `root`; none if there is no such folder."""
    system, top = file_system(root)
    top = top.rstrip("/")
    found = system.get_file_info(fs.FileSelector(top, recursive=True, allow_not_found=True))
    return [
        {"key": f.path[len(top) + 1 :], "modified": f.mtime_ns // 1000, "size": f.size}
        for f in found
        if f.type == fs.FileType.File
    ]


def share_out(listed: list[dict]) -> list[Objects]:
    """Deal objects out to tasks of bounded size."""
    tasks, held = [], TASK_BYTES
    for item in listed:
        if held >= TASK_BYTES or len(tasks[-1].items) >= TASK_OBJECTS:
            tasks.append(Objects([]))
            held = 0
        tasks[-1].items.append((item["key"], item["modified"]))
        held += item["size"]
    return tasks


def read_objects(root: str, items: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of the given objects, in batches of bounded size."""
    system, top = file_system(root)
    rows, held = [], 0
    for key, modified in items:
        with system.open_input_stream(f"{top.rstrip('/')}/{key}", compression=None) as stream:
            body = stream.read()
        rows.append({"key": key, "modified": modified, "body": body.decode("utf-8", "replace")})
        held += len(body)
        if held >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, ROWS)
            rows, held = [], 0
    yield pa.RecordBatch.from_pylist(rows, ROWS)


class RawObjects(DataSource):
    """The data source `raw_objects`; see the module's text."""

    @classmethod
    def name(cls) -> str:
        return "raw_objects"

    def schema(self) -> str:
        return "key string, modified timestamp_ntz, body string"

    def reader(self, schema: StructType) -> DataSourceReader:
        return ObjectReader(self.options["path"])

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return ObjectStreamReader(self.options["path"], self.options["listings"])


class ObjectReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> Sequence[InputPartition]:
        return share_out(find_objects(self.root)) or [Objects([])]

    def read(self, partition: Objects) -> Iterator[pa.RecordBatch]:
        return read_objects(self.root, partition.items)


class ObjectStreamReader(DataSourceStreamReader):
    def __init__(self, root: str, listings: str):
        self.root, self.listings = root, listings
        self.known: set[str] = set()
        self.read_listings = 0

    def _listing(self, number: int) -> str:
        return f"{file_system(self.listings)[1].rstrip('/')}/{number:012d}.parquet"

    def _load(self, number: int) -> list[dict]:
        system, _ = file_system(self.listings)
        with system.open_input_file(self._listing(number)) as source:
            return pq.read_table(source).to_pylist()

    def initialOffset(self) -> dict:
        return {"listings": 0}

    def latestOffset(self) -> dict:
        system, folder = file_system(self.listings)
        system.create_dir(folder, recursive=True)
        while system.get_file_info(self._listing(self.read_listings + 1)).type == fs.FileType.File:
            self.read_listings += 1
            self.known.update(item["key"] for item in self._load(self.read_listings))
        new = [item for item in find_objects(self.root) if item["key"] not in self.known]
        if new:
            # A listing appears under its name only when it is complete.
            draft = f"{folder.rstrip('/')}/draft-{uuid.uuid4().hex}"
            with system.open_output_stream(draft, compression=None) as out:
                pq.write_table(pa.Table.from_pylist(new, LISTED), out)
            self.read_listings += 1
            system.move(draft, self._listing(self.read_listings))
            self.known.update(item["key"] for item in new)
        return {"listings": self.read_listings}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return share_out([item for n in range(start["listings"], end["listings"]) for item in self._load(n + 1)])

    def read(self, partition: Objects) -> Iterator[pa.RecordBatch]:
        return read_objects(self.root, partition.items)
