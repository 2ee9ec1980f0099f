"""Write each row to a file whose name the row gives, and read such files back.

Spark's own writers choose the names of their files. This data source takes a
``name`` (a path below the target folder) and a ``content`` per row:

    spark.dataSource.register(NamedFiles)
    rows.select("name", "content").write.format("named_files").mode("append").save(folder)

:func:`write_named_files` does both.

A file appears under its name only once it is complete. A task that is repeated writes
the same names again, so it leaves no extra file. ``_SUCCESS`` marks a folder whose rows
are all written. Names must be unique, or the last file written stays.

:func:`read_named_files` lists and reads the files in tasks. Spark's own readers collect
the names of all files first, which takes too much memory for millions of small files.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType


@dataclass
class FilesWritten(WriterCommitMessage):
    count: int


class NamedFilesWriter(DataSourceArrowWriter):
    """Writes files into a staging folder of this job and moves each to its name.

    Tasks don't create the staging folder, so one that outlives a failed job can't bring it back."""

    def __init__(self, folder: str):
        self.folder = folder
        self.staging = f"_staging-{uuid.uuid4().hex}"
        storage, root = self._open()
        storage.create_dir(f"{root}/{self.staging}")

    def _open(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FilesWritten:
        storage, root = self._open()
        count, folders = 0, set()
        for batch in iterator:
            for name, content in zip(batch["name"], batch["content"]):
                target, part = f"{root}/{name.as_py()}", f"{root}/{self.staging}/{uuid.uuid4().hex}"
                if posixpath.dirname(target) not in folders:
                    folders.add(posixpath.dirname(target))
                    storage.create_dir(posixpath.dirname(target))
                with storage.open_output_stream(part, compression=None) as out:
                    out.write((content.as_py() or "").encode())
                storage.move(part, target)
                count += 1
        return FilesWritten(count)

    def _drop_staging(self) -> None:
        storage, root = self._open()
        if storage.get_file_info(f"{root}/{self.staging}").type == fs.FileType.Directory:
            storage.delete_dir(f"{root}/{self.staging}")

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        self._drop_staging()
        storage, root = self._open()
        storage.open_output_stream(f"{root}/_SUCCESS").close()

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self._drop_staging()


class NamedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "named_files"

    def schema(self) -> str:
        return "name string, content string"

    def writer(self, schema: StructType, overwrite: bool) -> NamedFilesWriter:
        if overwrite:
            raise ValueError("named_files only adds files; use mode append")
        return NamedFilesWriter(self.options["path"])


def write_named_files(df: DataFrame, folder: str) -> None:
    """Write ``df`` (``name``, ``content``) as one file per row below ``folder``: an
    absolute path, or an address that ``pyarrow.fs`` can open."""
    df.sparkSession.dataSource.register(NamedFiles)
    df.select("name", "content").write.format(NamedFiles.name()).mode("append").save(folder)


#: Bytes of file contents that a task holds before it passes them on, about.
READ_AT_ONCE = 8 << 20


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for address in batch["folder"].to_pylist():
            storage, folder = fs.FileSystem.from_uri(address)
            found = storage.get_file_info(fs.FileSelector(folder, recursive=True))
            names = [f.path[len(folder) :].lstrip("/") for f in found if f.type == fs.FileType.File]
            yield pa.RecordBatch.from_pydict({"folder": [address] * len(names), "name": pa.array(names, pa.string())})


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, size = [], 0
        for address, names in groupby(zip(batch["folder"].to_pylist(), batch["name"].to_pylist()), key=itemgetter(0)):
            storage, folder = fs.FileSystem.from_uri(address)
            for _, name in names:
                with storage.open_input_stream(f"{folder}/{name}", compression=None) as file:
                    contents.append(file.read().decode(errors="replace"))
                size += len(contents[-1])
                if size >= READ_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"content": pa.array(contents, pa.string())})
                    contents, size = [], 0
        yield pa.RecordBatch.from_pydict({"content": pa.array(contents, pa.string())})


def read_named_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ``content`` of every file in the folders right below ``folder``.

    Only the names of these folders are collected. The names of their files are
    shuffled, so that a large folder is read by many tasks."""
    storage, root = fs.FileSystem.from_uri(folder)
    below = [f.base_name for f in storage.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.Directory]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folders = spark.createDataFrame([(f"{folder}/{name}",) for name in below if not name.startswith("_")], "folder string")
    files = folders.repartition(tasks).mapInArrow(_list_files, "folder string, name string")
    return files.repartition(tasks).mapInArrow(_read_files, "content string")
