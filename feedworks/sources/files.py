"""Readers for the file layouts the feeds arrive in.

Every reader takes paths as arguments and, where the layout allows, a
declared schema, so no job pays for an inference pass over its input.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks import schemas


def path_exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether ``path`` exists on whatever storage it names; with ``folder``, as a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and (not folder or fs.getFileStatus(p).isDirectory())


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or directory. With a schema, only its columns are
    requested, so the scan prunes everything else."""
    df = spark.read.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def scan_table(spark: SparkSession, name: str, alias: str | None = None) -> DataFrame:
    """Scan a catalog table, optionally under an alias for self-describing joins."""
    df = spark.table(name)
    return df.alias(alias) if alias else df


def scan_gzip_jsonl(spark: SparkSession, paths: str | list[str], numbered: bool = True) -> DataFrame:
    """Read gzipped JSON-lines files as one row per line, streaming each file.

    Returns ``feed_file, line_no, received_at, line`` like the decode-lines
    table, plus any partition columns of the folder layout. ``received_at``
    is the file's modification time. A missing path is an error.

    A gzip file cannot be split, so each file is read start to end by one
    task and ``monotonically_increasing_id`` increases along its lines. With
    ``numbered=False`` ``line_no`` is that id: it orders the lines of a file
    exactly but is not 1-based, and the scan stays a single pass. With
    ``numbered=True`` the first id of every file (one small row per file)
    is subtracted.
    """
    raw = spark.read.text(paths)
    extra = [c for c in raw.columns if c != "value"]
    lines = raw.select(
        F.col("_metadata.file_path").alias("feed_file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
        *extra,
    )
    if not numbered:
        return lines
    firsts = lines.groupBy("feed_file").agg(F.min("line_no").alias("_first"))
    joined = lines.join(firsts, "feed_file")
    return joined.select(
        "feed_file",
        (F.col("line_no") - F.col("_first") + 1).alias("line_no"),
        "received_at",
        "line",
        *extra,
    )


LINES_PER_BATCH = 2_000


def _unzipped_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(file: str, received_at: pa.Scalar, first_no: int, lines: list[str]) -> pa.RecordBatch:
        n = len(lines)
        columns = [pa.array([file] * n), pa.array(range(first_no, first_no + n)), pa.repeat(received_at, n), pa.array(lines, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["feed_file", "line_no", "received_at", "line"])

    for files in batches:
        for file, received_at, content in zip(files["feed_file"], files["received_at"], files["content"]):
            name, lines, first_no = file.as_py(), [], 1
            try:
                with gzip.open(io.BytesIO(content.as_py() or b"")) as text:
                    for raw in text:
                        lines.append(raw.removesuffix(b"\n").removesuffix(b"\r").decode("utf-8", "replace"))
                        if len(lines) == LINES_PER_BATCH:
                            yield batch(name, received_at, first_no, lines)
                            first_no, lines = first_no + len(lines), []
            except (OSError, EOFError, zlib.error) as e:
                raise ValueError(f"damaged gzip file: {name}") from e
            if lines:
                yield batch(name, received_at, first_no, lines)


def unzip_lines(files: DataFrame) -> DataFrame:
    """Lines of gzip files held in a table: ``feed_file, received_at, content``
    becomes ``feed_file, line_no, received_at, line``.

    Lines are numbered from 1 and end in LF or CRLF. A file may consist of
    several gzip members; one without content has no lines. A file that can't be
    unzipped to its end fails the job. Each file is streamed, so a task holds the
    zipped files of one Arrow batch and a few thousand lines; for very large files,
    lower ``spark.sql.execution.arrow.maxRecordsPerBatch``."""
    return files.select("feed_file", "received_at", "content").mapInArrow(_unzipped_batches, schemas.DECODE_LINES)


def scan_json_glob(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every JSON document under a glob or directory into one table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_ndjson(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Read newline-delimited JSON parts with a declared schema."""
    return spark.read.schema(schema).json(paths)


def scan_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files that each hold one (possibly indented) JSON array of records."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType = schemas.BODY_LOOKUP) -> DataFrame:
    """Read CSV with one header row; quotes inside fields are doubled, empty fields are null and ``TRUE`` /
    ``FALSE`` are booleans."""
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("escape", '"').csv(path)


def read_decode_lines(spark: SparkSession, path: str) -> DataFrame:
    """The decode feed as ``feed_file, line_no, received_at, line``.

    ``path`` is a Parquet table of lines; use :func:`scan_gzip_jsonl` for the
    delivered ``.jsonl.gz`` files themselves.
    """
    return scan_parquet(spark, path, schemas.DECODE_LINES)


def read_decode_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered feed files, one row per file with its gzip bytes."""
    return scan_parquet(spark, path, schemas.DECODE_FILES)


def read_body_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    return scan_parquet(spark, path, schemas.BODY_CSV_LINES)


def read_vehicle_exports(spark: SparkSession, path: str) -> DataFrame:
    return scan_parquet(spark, path, schemas.VEHICLE_EXPORT_FILES)


def read_account_fetches(spark: SparkSession, path: str) -> DataFrame:
    return scan_parquet(spark, path, schemas.ACCOUNT_FETCHES)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
