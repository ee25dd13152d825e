"""Make WARC files seekable, and read records from them.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start. Storing each
record as its own gzip member and indexing its offset gives any task random access to any record.
"""

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from sparkmart.filesystem import FileSystem
from sparkmart.llm.files import BUFFER_BYTES, create_empty_dir, new_file, open_file
from sparkmart.scratch import materialize_to_parquet

_INDEX_SUFFIX = ".index.jsonl"
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)

_DOUBLE_CRLF = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 * 2**20
_BATCH_BYTES = 4 * 2**20


def normalize_archives(
    spark: SparkSession, source: str, output_dir: str, level: int = 6
) -> DataFrame:
    """Rewrite gzipped WARC files from a directory or glob into an empty ``output_dir``, one gzip member per record.

    Each file is decompressed in one streaming pass, so neither a file nor a record has to fit in memory. Record bytes
    and order are preserved. Each new archive gets a sidecar index with one JSON line per record. Returns one row per
    ``source`` file, with the new ``archive`` and its ``records`` count, or the ``error`` if the file is corrupt.
    Nothing is written for a corrupt file.
    """
    output_dir = create_empty_dir(spark, output_dir)

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            stem = path.rpartition("/")[2].partition(".")[0]
            archive_name = (
                f"{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
            )
            try:
                result = {
                    "archive": archive_name,
                    "records": _rewrite_archive(path, output_dir, archive_name, level),
                }
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                result = {"error": str(error)}
            yield pa.RecordBatch.from_pylist(
                [{"source": path, **result}], _REPORT_SCHEMA
            )

    files = spark.read.format("binaryFile").load(source).select("path")
    return materialize_to_parquet(
        files.mapInArrow(normalize_partition, from_arrow_schema(_REPORT_SCHEMA)),
        "normalized",
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``."""
    archive_dir = FileSystem(spark, archive_dir).qualified(archive_dir)
    index = spark.read.schema(_INDEX_SCHEMA).json(
        archive_dir, pathGlobFilter=f"*{_INDEX_SUFFIX}", mode="failfast"
    )
    return index.withColumn("archive", concat(lit(f"{archive_dir}/"), "archive"))


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by any subset of the rows from ``read_index``.

    Each output row has the WARC ``fields`` keyed by lowercase name, the ``http_header`` if any, and the ``payload``.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for member in _read_members(
            chain.from_iterable(batch.to_pylist() for batch in batches)
        ):
            records.append(_parse_record(member))
            buffered_bytes += len(member)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return index.select("archive", "offset", "length").mapInArrow(
        fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def _rewrite_archive(
    source: str, output_dir: str, archive_name: str, level: int
) -> int:
    record_count = 0
    with (
        open_file(source) as file,
        gzip.open(io.BufferedReader(file, BUFFER_BYTES)) as stream,
        new_file(f"{output_dir}/{archive_name}{_INDEX_SUFFIX}") as index,
        new_file(f"{output_dir}/{archive_name}") as archive,
    ):
        while header := _read_header(stream):
            fields, offset = _parse_header_fields(header), archive.tell()
            compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
            for chunk in chain([header], _read_block(stream, fields), [_DOUBLE_CRLF]):
                archive.write(compressor.compress(chunk))
            archive.write(compressor.flush())
            entry = {
                "archive": archive_name,
                "offset": offset,
                "length": archive.tell() - offset,
            }
            field_map = {
                "record_type": "warc-type",
                "record_id": "warc-record-id",
                "url": "warc-target-uri",
            }
            index.write(
                json.dumps(
                    entry | {key: fields.get(field) for key, field in field_map.items()}
                ).encode()
                + b"\n"
            )
            record_count += 1
    return record_count


def _read_header(stream: io.BufferedIOBase) -> bytes:
    """Read the next record's header, including its terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        continue
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    header = bytearray(line)
    while line.strip(b"\r\n"):
        header += (line := stream.readline(_MAX_HEADER_BYTES))
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise ValueError("a record's header has no end")
    return bytes(header)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t\r") for name, colon, value in pairs if colon}


def _read_block(stream: io.BufferedIOBase, fields: dict[str, str]) -> Iterator[bytes]:
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no Content-Length")
    remaining = int(fields["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, BUFFER_BYTES))):
            raise EOFError("the last record is cut off")
        remaining -= len(chunk)
        yield chunk


def _read_members(entries: Iterator[dict]) -> Iterator[bytes]:
    for archive, archive_entries in groupby(
        entries, key=lambda entry: entry["archive"]
    ):
        with io.BufferedReader(open_file(archive), BUFFER_BYTES) as file:
            for entry in archive_entries:
                file.seek(entry["offset"])
                yield zlib.decompress(file.read(entry["length"]), 16 + zlib.MAX_WBITS)


def _parse_record(record: bytes) -> dict:
    header = _read_header(io.BytesIO(record))
    fields = _parse_header_fields(header)
    block = record[len(header) : -len(_DOUBLE_CRLF)]
    if not fields.get("content-type", "").startswith("application/http"):
        return {"fields": fields, "payload": block}
    http_header, _, payload = block.partition(_DOUBLE_CRLF)
    return {
        "fields": fields,
        "http_header": http_header.decode("latin-1"),
        "payload": payload,
    }
