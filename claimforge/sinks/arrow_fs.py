"""Opening output folders from executors, through Arrow's file systems.

A path without a scheme means the cluster's default file system to Spark, but the local
disk to Arrow. The driver therefore qualifies a path (``fs.qualified``) before tasks
open it here.
"""

from __future__ import annotations

from pyarrow import fs as pafs

#: Schemes of Hadoop's connectors and Arrow's names for the same stores.
SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(path: str) -> str:
    """A qualified path as Arrow spells it: ``file:///x`` for ``file:/x``, ``s3://`` for ``s3a://``."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        raise ValueError(f"{path} has no scheme; qualify it on the driver first")
    if not rest.startswith("//"):
        rest = "//" + rest
    return f"{SCHEMES.get(scheme, scheme)}:{rest}"


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """(file system, folder on it) of a qualified path. Local names are taken as they are."""
    uri = arrow_uri(path)
    if uri.startswith("file://"):
        return pafs.LocalFileSystem(), "/" + uri[7:].lstrip("/")
    return pafs.FileSystem.from_uri(uri)
