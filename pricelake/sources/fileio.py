"""Executor-side helpers to stream, store, unzip and fingerprint individual raw files.

Spark has no raw file writer and no ZIP reader, and its ``binaryFile`` source loads each file into
one row of at most 2 GB. These helpers work in chunks instead, so a task can process a file of any size.
"""

import codecs
import hashlib
import io
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 8 * 2**20
DOWNLOAD_TIMEOUT_SECONDS = 120
HEADER_FIELD_PATTERN = re.compile(r'"((?:[^"]|"")*)";|([^;]*);')


class SourceError(Exception):
    """Raised when a source cannot be fetched or extracted. Not used for write failures."""


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (not URL-encoded) to a filesystem and the path within it."""
    local_match = re.fullmatch(r"(?:file:(?://)?)?(/.*)", path, re.DOTALL)
    if local_match:
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def open_file(source: str | bytes) -> pa.NativeFile:
    """Open a seekable stream from a file path or in-memory bytes."""
    if isinstance(source, bytes):
        return pa.BufferReader(source)
    filesystem, path = resolve_filesystem(source)
    return filesystem.open_input_file(path)


def read_chunks(source: str | bytes, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Yield the content of a file or HTTP URL in chunks."""
    is_remote = isinstance(source, str) and source.startswith(("http://", "https://"))
    with _wrap_source_errors(), (
        urlopen(source, timeout=DOWNLOAD_TIMEOUT_SECONDS)
        if is_remote
        else open_file(source)
    ) as stream:
        yield from iter(lambda: stream.read(size), b"")
        if is_remote and stream.length:
            raise EOFError(f"the answer ended {stream.length} bytes early")


def store(chunks: Iterable[bytes], folder: str, name: str | None = None) -> dict:
    """Write a file atomically. If ``name`` is omitted, the file is named after its SHA-256 hash.

    The write is idempotent, so tasks that call this can be retried safely.
    """
    filesystem, root = resolve_filesystem(folder)
    filesystem.create_dir(posixpath.dirname(f"{root}/{name or ''}"))
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    digest = hashlib.sha256()
    n_bytes = 0
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as output:
            for chunk in chunks:
                digest.update(chunk)
                n_bytes += output.write(chunk)
        name = name or f"{digest.hexdigest()}.csv"
        filesystem.move(temp_path, f"{root}/{name}")
    except BaseException:
        with suppress(FileNotFoundError):
            filesystem.delete_file(temp_path)
        raise
    return {
        "path": f"{folder}/{name}",
        "sha256": digest.hexdigest(),
        "n_bytes": n_bytes,
    }


def extract_first_csv(archive: str | bytes, folder: str) -> dict:
    """Extract the first CSV member of a ZIP archive to ``folder`` and return the status and details."""
    try:
        with open_file(archive) as stream:
            with _wrap_source_errors():
                zip_file = zipfile.ZipFile(stream)
            csv_members = [
                member
                for member in zip_file.infolist()
                if member.filename.lower().endswith(".csv")
            ]
            if not csv_members:
                return {
                    "status": "no_csv",
                    "n_csv_members": 0,
                    "problem": "the archive holds no CSV file",
                }
            file_info = store(_read_member_chunks(zip_file, csv_members[0]), folder)
    except SourceError as error:
        return {"status": "unreadable", "problem": str(error)}
    status = "ok" if len(csv_members) == 1 else "several"
    return {
        "status": status,
        "n_csv_members": len(csv_members),
        "member_name": csv_members[0].filename,
        **file_info,
    }


def list_folder(folder: str) -> Iterator[str]:
    """List the file names in a folder. A missing folder is treated as empty."""
    filesystem, root = resolve_filesystem(folder)
    entries = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    return (entry.base_name for entry in entries if entry.is_file)


def content_hash(path: str) -> str | None:
    """Return the SHA-256 hash of a file, or ``None`` if the file does not exist."""
    filesystem, resolved_path = resolve_filesystem(path)
    if not filesystem.get_file_info(resolved_path).is_file:
        return None
    digest = hashlib.sha256()
    for chunk in read_chunks(path):
        digest.update(chunk)
    return digest.hexdigest()


def fingerprint(source: str | bytes, block_bytes: int) -> dict:
    """Determine a CSV file's hash, encoding, header and split offsets in one pass.

    A line break is a record boundary only after an even number of quotes. ``cuts`` lists the byte offsets of
    such boundaries about ``block_bytes`` apart, from the end of the header to the end of the file.
    """
    digest = hashlib.sha256()
    decoder = codecs.getincrementaldecoder("utf-8")()
    is_utf8 = True
    n_bytes = 0
    n_quotes = 0
    split_offsets = []
    for chunk in read_chunks(source, block_bytes):
        digest.update(chunk)
        is_utf8 = is_utf8 and _can_decode(decoder, chunk)
        if (
            n_bytes
            and (record_end := _find_first_record_end(chunk, n_quotes)) is not None
        ):
            split_offsets.append(n_bytes + record_end)
        n_quotes += chunk.count(b'"')
        n_bytes += len(chunk)
    encoding = "utf-8" if is_utf8 and _can_decode(decoder, b"") else "latin-1"
    with io.BufferedReader(open_file(source)) as stream:
        has_bom = stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
        if not (has_bom and encoding == "utf-8"):
            stream.seek(0)
        header = _read_header(stream, encoding)
        data_start = stream.tell()
    return {
        "n_bytes": n_bytes,
        "sha256": digest.hexdigest(),
        "encoding": encoding,
        "has_bom": has_bom,
        "header": header,
        "cuts": sorted(
            {
                data_start,
                n_bytes,
                *(offset for offset in split_offsets if offset > data_start),
            }
        ),
    }


@contextmanager
def _wrap_source_errors() -> Iterator[None]:
    # Catch broadly: network failures and corrupt archives raise many unrelated exception types.
    try:
        yield
    except Exception as error:
        raise SourceError(f"{type(error).__name__}: {error}") from error


def _read_member_chunks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[bytes]:
    with _wrap_source_errors(), archive.open(member) as stream:
        yield from iter(lambda: stream.read(CHUNK_BYTES), b"")


def _can_decode(decoder: codecs.IncrementalDecoder, chunk: bytes) -> bool:
    try:
        decoder.decode(chunk, final=not chunk)
    except UnicodeDecodeError:
        return False
    return True


def _find_first_record_end(chunk: bytes, n_quotes: int) -> int | None:
    stream = io.BytesIO(chunk)
    for line in stream:
        n_quotes += line.count(b'"')
        if n_quotes % 2 == 0 and line.endswith(b"\n"):
            return stream.tell()
    return None


def _read_header(stream: BinaryIO, encoding: str) -> list[str]:
    lines, n_quotes = [], 0
    for line in stream:
        if lines or line not in (b"\n", b"\r\n"):
            lines.append(line)
            n_quotes += line.count(b'"')
            if n_quotes % 2 == 0:
                break
    record = re.sub(r"\r?\n\Z", "", b"".join(lines).decode(encoding))
    fields = HEADER_FIELD_PATTERN.findall(record + ";") if lines else []
    return [quoted.replace('""', '"') or unquoted for quoted, unquoted in fields]
