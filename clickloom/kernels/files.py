"""File system access from inside Spark tasks."""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


def write_text_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream (name, line) rows, sorted by name, to one file per name. Retries overwrite them."""
    filesystem, path = resolve_filesystem(folder)
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for name, file_rows in groupby(rows, itemgetter(0)):
        with filesystem.open_output_stream(
            f"{path}/{name}", None, buffer_size=2**16
        ) as stream:
            stream.writelines(f"{line}\n".encode() for _, line in file_rows)
    yield from ()
