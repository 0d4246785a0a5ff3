"""Writing whole files from executor tasks through Arrow's filesystem layer.

Used where one output file per group is the product (marketplace CSV
chunks, upload archives). Each task writes the files of its own groups, so
nothing passes through the Spark driver, and a retried task rewrites the
same deterministic file names.
"""

from __future__ import annotations

import re

from pyarrow import NativeFile, fs


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Filesystem and path for a folder URI (``file:``, plain paths, ``hdfs://``, ``s3://``)."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri[len("file:"):].replace("///", "/").replace("//", "/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def file_uri(folder_uri: str, path: str) -> str:
    """A path on the folder's filesystem, written the way the folder is."""
    return folder_uri.rstrip("/") + path[len(resolve(folder_uri)[1].rstrip("/")):]


def open_output(folder_uri: str, name: str) -> NativeFile:
    """A stream that writes ``<folder>/<name>`` piece by piece; replaces an existing file."""
    filesystem, folder = resolve(folder_uri)
    path = f"{folder.rstrip('/')}/{name}"
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return filesystem.open_output_stream(path)


def write_bytes(folder_uri: str, name: str, data: bytes, overwrite: bool = True) -> str:
    """Write ``data`` as ``<folder>/<name>`` (the name may hold subfolders); refuses an existing file unless ``overwrite``."""
    filesystem, folder = resolve(folder_uri)
    path = f"{folder.rstrip('/')}/{name}"
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    if not overwrite and filesystem.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    with filesystem.open_output_stream(path) as out:
        out.write(data)
    return path


def read_bytes(file_uri: str) -> bytes:
    filesystem, path = resolve(file_uri)
    with filesystem.open_input_stream(path) as stream:
        return stream.read()


def list_names(folder_uri: str) -> list[str]:
    """Base names of the files directly in a folder; empty when the folder does not exist."""
    filesystem, folder = resolve(folder_uri)
    if filesystem.get_file_info(folder).type == fs.FileType.NotFound:
        return []
    infos = filesystem.get_file_info(fs.FileSelector(folder, recursive=False))
    return [info.base_name for info in infos if info.type == fs.FileType.File]
