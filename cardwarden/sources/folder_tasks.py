"""List, read, write and move files in a shared folder from within Spark tasks.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, and need paths to be collected
to the driver. Arrow filesystems list every file and can take their paths from a DataFrame. This module
imports nothing from the package because it is shipped to the executors with the task.
"""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

ENTRY_SCHEMA = "path string, is_folder boolean, size_bytes long, modified_ns long"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_ns": pa.int64(),
    }
)

# Chunk size used when scanning for the next newline.
_READ_AHEAD_BYTES = 1 << 16

Batches = Iterator[pa.RecordBatch]


def list_folders(root: str, recursive: bool, batches: Batches) -> Batches:
    """Expand each folder in ``ENTRY_SCHEMA`` batches into its children, or all files below it if ``recursive``."""
    filesystem, base_path = _resolve_filesystem(root)
    for batch in batches:
        yield batch.filter(~batch["is_folder"].to_numpy(zero_copy_only=False)).cast(
            _ENTRY_ARROW_SCHEMA
        )
        for folder in batch["path"].filter(batch["is_folder"]).to_pylist():
            file_infos = filesystem.get_file_info(
                fs.FileSelector(
                    f"{base_path}/{folder}".rstrip("/"), recursive=recursive
                )
            )
            entries = (
                (
                    entry.path.removeprefix(f"{base_path}/"),
                    not entry.is_file,
                    entry.size,
                    entry.mtime_ns,
                )
                for entry in file_infos
                if entry.is_file
                or (entry.type == fs.FileType.Directory and not recursive)
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(_ENTRY_ARROW_SCHEMA))
            )


def read_files(root: str, batches: Batches) -> Batches:
    """Read the file at each row's ``path`` into a ``content`` column, one file at a time."""
    filesystem, base_path = _resolve_filesystem(root)
    for row in _iter_single_row_batches(batches):
        with filesystem.open_input_file(f"{base_path}/{row['path'][0]}") as file:
            yield row.append_column("content", pa.array([file.read()]))


def read_blocks(root: str, batches: Batches) -> Batches:
    """Read into ``content`` the complete lines of each row's ``path`` that begin in the byte range ``[start, end)``."""
    filesystem, base_path = _resolve_filesystem(root)
    for row in _iter_single_row_batches(batches):
        with filesystem.open_input_file(f"{base_path}/{row['path'][0]}") as file:
            start, end = (
                _find_next_line_start(file, row[name][0].as_py())
                for name in ("start", "end")
            )
            yield row.append_column(
                "content", pa.array([file.read_at(end - start, start)])
            )


def write_files(root: str, batches: Batches) -> Batches:
    """Write each row's ``content`` to its ``path``. Idempotent: a retried task writes the same bytes."""
    filesystem, base_path = _resolve_filesystem(root)
    for row in _iter_single_row_batches(batches):
        target_path = posixpath.normpath(
            posixpath.join(base_path, row["path"][0].as_py())
        )
        if not target_path.startswith(f"{base_path}/"):
            raise ValueError(f"{row['path'][0]} leads out of the drop folder")
        filesystem.create_dir(posixpath.dirname(target_path))
        with filesystem.open_output_stream(target_path, compression=None) as stream:
            stream.write(row["content"][0].as_py())
    yield from ()


def move_files(root: str, other_root: str, batches: Batches) -> Batches:
    """Move each ``path`` to the same relative path under ``other_root``, appending its ``suffix``. Safe to retry.

    A file is skipped if it is missing or its ``size_bytes`` or ``modified_ns`` no longer match the row. Existing
    files are never overwritten: on a name collision, a sequence number is inserted before the suffix.
    """
    (filesystem, source_base), (_, target_base) = _resolve_filesystem(
        root
    ), _resolve_filesystem(other_root)
    for row in (row for batch in batches for row in batch.to_pylist()):
        file_info = filesystem.get_file_info(f"{source_base}/{row['path']}")
        if (file_info.size, file_info.mtime_ns) == (
            row["size_bytes"],
            row["modified_ns"],
        ):
            target_path = f"{target_base}/{row['path']}{row['suffix']}"
            sequence_number = 1
            while filesystem.get_file_info(target_path).type != fs.FileType.NotFound:
                sequence_number += 1
                target_path = (
                    f"{target_base}/{row['path']}.{sequence_number}{row['suffix']}"
                )
            filesystem.create_dir(posixpath.dirname(target_path))
            filesystem.move(file_info.path, target_path)
    yield from ()


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and base path. Arrow expects plain local paths, and ``s3`` instead of Hadoop's ``s3a``."""
    return fs.FileSystem.from_uri(
        root.removeprefix("file:").replace("s3a://", "s3://", 1)
    )


def _iter_single_row_batches(batches: Batches) -> Batches:
    return (
        batch.slice(row_index, 1)
        for batch in batches
        for row_index in range(len(batch))
    )


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    while 0 < offset < file.size():
        newline_index = file.read_at(_READ_AHEAD_BYTES, offset - 1).find(b"\n")
        if newline_index >= 0:
            return offset + newline_index
        offset += _READ_AHEAD_BYTES
    return min(offset, file.size())
