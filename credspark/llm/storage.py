"""Folders that tasks write through Arrow, named as Spark names them."""

from __future__ import annotations

import re

from pyarrow import fs


def arrow_uri(path: str) -> str:
    """The name Arrow has for a path: ``s3a://`` and ``s3n://`` are ``s3://``, and ``dbfs:/`` is
    mounted as ``/dbfs/``. Other paths stay."""
    return re.sub(r"^dbfs:/+", "/dbfs/", re.sub(r"^s3[an]://", "s3://", path))


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the folder's name there."""
    return fs.FileSystem.from_uri(arrow_uri(path))
