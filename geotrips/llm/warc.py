"""WARC archives of web pages: written whole, made seekable, and read back by record.

Spark writes each archive as one gzip stream, which is quick to make but can only be read
from its start. ``normalise`` inflates each such stream once, without holding it in memory,
writes every record as a gzip member of its own and, beside the archive, an index of where
each member lies. Readers then fetch any record alone.

An archive and its index are written under names new to each attempt and count only if the
task that made them reports them. So a repeated task leaves nothing half-written in use.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrips.llm.common import stored
from geotrips.session import workspace

#: Payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
#: What a revisit record says about its payload: that it equals another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 20
#: Payload bytes that a reader gathers before it hands rows on.
_PAYLOADS_AT_ONCE = 16 << 20
_INDEX = "archive string, offset long, length long, record string"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it, for a URI of any store that Arrow knows or a local path."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _record_name(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html", date: Column | None = None) -> None:
    """One record for each page, in gzip archives of one stream each.

    Of equal payloads of at least ``REVISIT_BYTES`` the page with the largest key is stored;
    the others become revisit records that refer to it. A null body counts as empty; rows
    without a key are stored but never referred to. Control characters in a URL are left out.
    ``date`` says when a page was captured, by default the time of writing.
    """
    captured = F.coalesce(F.current_timestamp() if date is None else date, F.current_timestamp())
    rows = pages.select(
        F.col(key).cast("long").alias("key"),
        F.coalesce(F.regexp_replace(F.col(url).cast("string"), r"[\x00-\x20\x7F]+", ""), F.lit("")).alias("url"),
        F.coalesce(F.col(body).cast("string"), F.lit("")).alias("body"),
        F.date_format(F.to_utc_timestamp(captured, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    ).withColumns({"digest": F.sha1(F.col("body").cast("binary")), "size": F.octet_length("body")})
    # Bodies meet their holder by key, so copies of one page are dealt to many tasks.
    large = rows.where((F.col("size") >= REVISIT_BYTES) & F.col("key").isNotNull()).select("key", "digest")
    holders = large.groupBy("digest").agg(F.max("key").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(holders, "digest").where("key <> holder").distinct()
    revisit = F.col("holder").isNotNull()
    kept = F.when(revisit, "").otherwise(F.col("body"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_name(F.col("key"))),
        _field("WARC-Date", F.col("date")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("WARC-Payload-Length", F.col("size").cast("string")),
        F.when(revisit, F.concat(_field("WARC-Refers-To", _record_name(F.col("holder"))), _field("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        _field("Content-Length", F.octet_length(kept).cast("string")),
        F.lit("\r\n"),
        kept,
    )
    records = rows.join(revisits, ["key", "digest"], "left").select(record.alias("value"))
    records.write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(folder)


def records(stream: BinaryIO) -> Iterator[bytes]:
    """Each record of a gzip stream of one or more members, with its closing blank lines."""
    inflate, held, start = zlib.decompressobj(31), bytearray(), 0
    need = None  # bytes of the record at ``start``, once its head is known
    while data := stream.read(_READ):
        while data:
            held += inflate.decompress(data)
            data = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
        while True:
            if need is None and (end := held.find(b"\r\n\r\n", start)) >= 0:
                need = end + 4 - start + int(head_fields(held[start:end])["content-length"]) + 4
            if need is None or len(held) - start < need:
                break
            yield bytes(held[start : start + need])
            start, need = start + need, None
        del held[:start]
        start = 0
    if held:
        raise ValueError("the archive ends within a record")


def head_fields(head: bytes) -> dict[str, str]:
    lines = bytes(head).decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive in column ``path`` with one gzip member for each record.

    Returns the index (archive, offset, length, record), which also lies beside each archive
    as lines of JSON.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            archive, index, offset = posixpath.join(folder, f"{uuid.uuid4().hex}.warc.gz"), [], 0
            (source, source_path), (target, target_path) = _open(path), _open(archive)
            target.create_dir(posixpath.dirname(target_path), recursive=True)
            with source.open_input_stream(source_path, compression=None) as stream, target.open_output_stream(target_path, compression=None) as out:
                for record in records(stream):
                    member = zlib.compressobj(6, zlib.DEFLATED, 31)
                    packed = member.compress(record) + member.flush()
                    out.write(packed)
                    index.append((archive, offset, len(packed), head_fields(record[: record.index(b"\r\n\r\n")])["warc-record-id"]))
                    offset += len(packed)
            with target.open_output_stream(f"{target_path}.idx", compression=None) as out:
                for _, at, length, name in index:
                    out.write(json.dumps({"offset": at, "length": length, "record": name}).encode() + b"\n")
            yield pd.DataFrame(index, columns=["archive", "offset", "length", "record"])

    return stored(archives.select("path").mapInPandas(run, _INDEX), "warc-index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """(page_id, record_type, refers_to, payload_bytes, payload_digest, payload) of the records in an index.

    Sizes and digests of stored payloads are taken from the payload itself, those of revisits
    from the record's head. Without ``payloads`` that column is left out.
    """
    columns = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", *(["payload"] if payloads else [])]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, members in batch.groupby("archive"):
                store, path = _open(archive)
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for offset, length in zip(members["offset"], members["length"], strict=True):
                        file.seek(offset)
                        head, _, rest = zlib.decompress(file.read(length), 31).partition(b"\r\n\r\n")
                        fields, payload = head_fields(head), rest[:-4]
                        whole = fields["warc-type"] == "response"
                        size = len(payload) if whole else int(fields["warc-payload-length"])
                        digest = hashlib.sha1(payload).hexdigest() if whole else fields["warc-payload-digest"].removeprefix("sha1:")
                        rows.append((page(fields["warc-record-id"]), fields["warc-type"], page(fields.get("warc-refers-to")), size, digest, *([payload] if payloads else [])))
                        held += len(payload) if payloads else 0
                        if held >= _PAYLOADS_AT_ONCE:
                            yield frame(rows)
                            rows, held = [], 0
                yield frame(rows)

    schema = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"
    return index.mapInPandas(run, schema + (", payload binary" if payloads else ""))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to archives under the shared checkpoint folder, normalise them, and index the result."""
    folder = workspace(pages.sparkSession, "warc")
    write_archives(pages, f"{folder}/streams")
    files = pages.sparkSession.read.format("binaryFile").load(f"{folder}/streams").select("path")
    return normalise(files.repartition(max(1, files.count())), f"{folder}/archives")
