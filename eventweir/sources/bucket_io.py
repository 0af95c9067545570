"""Executor-side file I/O for paths that are only known from the data.

Spark's readers need their paths at planning time, so the paths in a stream of notices would have
to be collected to the driver first. These functions run in ``mapInArrow`` instead. They only
list files and transfer byte blocks; Spark splits the blocks into lines.

The module is pickled by value for the executors, so it must not import the rest of the package.
"""

from __future__ import annotations

import errno
import gzip
import itertools
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

BLOCK_BYTES = 1 << 20

# File extensions and magic-byte pattern for each compression format.
COMPRESSIONS = {
    "gzip": ((".gz",), rb"\x1f\x8b"),
    "bzip2": ((".bz2",), rb"BZh[1-9](1AY&SY|\x17rE8P\x90)"),
    "zstd": ((".zst", ".zstd"), rb"\x28\xb5\x2f\xfd|[\x50-\x5f]\x2a\x4d\x18"),
    "deflate": ((".deflate", ".zlib"), rb"[\x08\x18\x28\x38\x48\x58\x68\x78](?s:.{7})"),
    "zip": ((".zip",), rb"PK(\x03\x04|\x05\x06)"),
}
UNCOMPRESSED = "none"

_ROWS_PER_BATCH = 4096
_HEAD_BYTES = 256
_LINE_END = re.compile(rb"\r\n?|\n")

# Arrow raises the same error type for corrupt data and storage failures; only the message differs.
_CORRUPTION_ERROR = re.compile("decompress failed|inflate failed|Truncated compressed")


def list_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each row once per file under its ``root`` that matches its ``target``.

    Adds the file's path and size. A row with no matches is emitted once, with nulls.
    """
    open_cached = cache(open_uri)

    def iter_matches(
        uploads: list[dict],
    ) -> Iterator[tuple[int, str | None, int | None]]:
        for index, upload in enumerate(uploads):
            (arrow_fs, base), has_match = open_cached(upload["root"]), False
            if _is_safe_path(target := upload["target"]):
                for entry in _expand_glob(
                    arrow_fs, base, target.split("/"), upload["is_literal"]
                ):
                    has_match = True
                    yield index, _relative_path(entry, base), entry.size
            if not has_match:
                yield index, None, None

    for batch in batches:
        rows = iter_matches(batch.select(["root", "target", "is_literal"]).to_pylist())
        while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
            indices, paths, sizes = zip(*chunk)
            yield (
                batch.take(list(indices))
                .append_column("file_path", pa.array(paths, batch["target"].type))
                .append_column("file_size", pa.array(sizes, pa.int64()))
            )


def list_folders(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``path``, ``is_file`` and ``modified_at`` for the direct children of each ``path``."""
    arrow_fs, base = open_uri(root)
    rows = (
        {
            "path": _relative_path(entry, base),
            "is_file": entry.is_file,
            "modified_at": entry.mtime,
        }
        for batch in batches
        for directory in batch["path"].to_pylist()
        for entry in arrow_fs.get_file_info(
            fs.FileSelector(f"{base}/{directory}".rstrip("/"), allow_not_found=True)
        )
        if entry.is_file or entry.type == fs.FileType.Directory
    )
    fields = {
        "path": pa.string(),
        "is_file": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
    while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, pa.schema(fields))


def read_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each row once per line-aligned ``block`` in its file split (``piece`` of ``pieces``).

    Also adds the file's ``compression``. A null block marks a row without a ``file_path``, or
    the unreadable remainder of a corrupt file.
    """
    open_cached = cache(open_uri)

    def read_split(row: dict) -> Iterator[tuple[str | None, bytes | None]]:
        if row["file_path"] is None:
            yield None, None
            return
        arrow_fs, base = open_cached(row["root"])
        size = row["file_size"]
        split_index = row["piece"]
        num_splits = row["pieces"]
        end = (
            size * (split_index + 1) // num_splits
            if split_index + 1 < num_splits
            else math.inf
        )
        with arrow_fs.open_input_file(posixpath.join(base, row["file_path"])) as stream:
            compression = detect_compression(row["file_path"], stream)
            if compression == UNCOMPRESSED:
                blocks = read_byte_range(stream, size * split_index // num_splits, end)
            else:
                blocks = _decompress_blocks(stream, compression)
            yield from zip(itertools.repeat(compression), blocks)

    def with_blocks(batch: pa.RecordBatch, buffer: list[tuple]) -> pa.RecordBatch:
        indices, compressions, blocks = zip(*buffer)
        return (
            batch.take(list(indices))
            .append_column("compression", pa.array(compressions, pa.string()))
            .append_column("block", pa.array(blocks, pa.binary()))
        )

    for batch in batches:
        buffer, buffered_bytes = [], 0
        rows = batch.select(
            ["root", "file_path", "file_size", "piece", "pieces"]
        ).to_pylist()
        for index, row in enumerate(rows):
            for compression, block in read_split(row):
                buffer.append((index, compression, block))
                buffered_bytes += len(block or b"")
                if buffered_bytes >= BLOCK_BYTES:
                    yield with_blocks(batch, buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield with_blocks(batch, buffer)


def write_texts(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each ``file_text`` to its ``file_path`` and yield the paths."""
    arrow_fs, base = open_uri(root)
    for batch in batches:
        is_text = batch["file_text"].type in (pa.string(), pa.large_string())
        for name, content in zip(batch["file_path"].to_pylist(), batch["file_text"]):
            if not _is_safe_path(name):
                raise ValueError(f"not a path below the root: {name!r}")
            path = posixpath.join(base, name)
            arrow_fs.create_dir(posixpath.dirname(path))
            compression = "gzip" if is_text and name.endswith(".gz") else None
            with arrow_fs.open_output_stream(path, compression=compression) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["file_path"])


def open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def detect_compression(name: str, stream: BinaryIO) -> str:
    """Return the compression implied by the file extension, if the magic bytes confirm it."""
    for compression, (extensions, magic) in COMPRESSIONS.items():
        if name.lower().endswith(extensions):
            header = stream.read(_HEAD_BYTES)
            stream.seek(0)
            if re.match(magic, header) and (
                compression != "deflate" or _is_deflate_stream(header)
            ):
                return compression
    return UNCOMPRESSED


def _is_deflate_stream(header: bytes) -> bool:
    """Check that the leading bytes decompress, since text can match a deflate header by chance."""
    try:
        zlib.decompressobj().decompress(header)
    except zlib.error:
        return False
    return True


def _relative_path(entry: fs.FileInfo, base: str) -> str:
    return entry.path.removeprefix(base).lstrip("/")


def _is_safe_path(path: str | None) -> bool:
    """Return whether an untrusted path is normalized and stays under the root."""
    return (
        path is not None
        and "\0" not in path
        and {"", ".", ".."}.isdisjoint(path.split("/"))
    )


def _expand_glob(
    arrow_fs: fs.FileSystem,
    directory: str,
    segments: list[str],
    is_literal: bool = False,
) -> Iterator[fs.FileInfo]:
    """Yield the files under ``directory`` that match ``segments``.

    Directories are listed only to expand a ``*``.
    """
    prefix = list(
        itertools.takewhile(lambda segment: is_literal or "*" not in segment, segments)
    )
    try:
        prefix_info = arrow_fs.get_file_info(posixpath.join(directory, *prefix))
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG:
            return
        raise
    if len(prefix) == len(segments):
        if prefix_info.is_file:
            yield prefix_info
    elif prefix_info.type == fs.FileType.Directory:
        pattern, *remaining = segments[len(prefix) :]
        matches = re.compile(
            "[^/]*".join(map(re.escape, re.split(r"\*+", pattern)))
        ).fullmatch
        for entry in arrow_fs.get_file_info(fs.FileSelector(prefix_info.path)):
            if not matches(entry.base_name):
                continue
            if remaining:
                yield from _expand_glob(arrow_fs, entry.path, remaining)
            elif entry.is_file:
                yield entry


def _line_aligned_blocks(streams: Iterable[BinaryIO]) -> Iterator[bytes]:
    """Concatenate streams and yield blocks split at line boundaries, never inside a CRLF."""
    remainder = b""
    for stream in streams:
        while chunk := stream.read(max(BLOCK_BYTES, len(remainder))):
            data = remainder + chunk
            boundary = max(data.rfind(b"\n"), data.rfind(b"\r", 0, -1)) + 1
            remainder = data[boundary:]
            if boundary:
                yield data[:boundary]
    if remainder:
        yield remainder


def _decompress_blocks(stream: BinaryIO, compression: str) -> Iterator[bytes | None]:
    try:
        yield from _line_aligned_blocks(_open_members(stream, compression))
    except (
        gzip.BadGzipFile,
        zipfile.BadZipFile,
        EOFError,
        zlib.error,
        NotImplementedError,
    ):
        yield None
    except OSError as error:
        if not _CORRUPTION_ERROR.search(str(error)):
            raise
        yield None


def _open_members(stream: BinaryIO, compression: str) -> Iterator[BinaryIO]:
    if compression == "zip":
        archive = zipfile.ZipFile(stream)
        if any(member.flag_bits & 1 for member in archive.infolist()):
            raise zipfile.BadZipFile("the archive is encrypted")
        yield from map(archive.open, archive.infolist())
    elif compression == "gzip":
        yield gzip.GzipFile(fileobj=stream, mode="rb")
    else:
        # Arrow's gzip codec also reads zlib-wrapped deflate streams (RFC 1950).
        codec = {"bzip2": "bz2", "zstd": "zstd", "deflate": "gzip"}[compression]
        yield pa.CompressedInputStream(stream, codec)


def read_byte_range(stream: BinaryIO, start: int, end: float) -> Iterator[bytes]:
    """Yield blocks of the lines that begin in the byte range ``[start, end)``."""
    position = max(start - 1, 0)
    stream.seek(position)
    for block in _line_aligned_blocks([stream]):
        stop = min(end - position, len(block))
        yield block[
            _next_line_offset(block, start - position) : _next_line_offset(block, stop)
        ]
        position += len(block)
        if position >= end:
            return


def _next_line_offset(block: bytes, offset: int) -> int:
    if offset <= 0:
        return 0
    line_end = _LINE_END.search(block, offset - 1)
    return line_end.end() if line_end else len(block)
