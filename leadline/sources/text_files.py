"""Writing very many small text files, one per name, from the tasks that hold their lines."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from leadline.sources.files import Folder

_LOCAL_FILE_SCHEME = "file:"


def write_text_files(lines: DataFrame, path: str) -> None:
    """Write rows of a name and a text as the lines of one file in ``<path>/<name column>=<name>/``.

    A name must be safe in a path, and its rows must follow each other in one task. The folder must be new, and is
    complete once this returns.

    On a mounted file system, Hadoop without its native library starts a process for every folder, file and checksum
    that it creates, which costs far more than writing them. There the tasks create the files themselves.
    """
    folder = Folder(lines.sparkSession, path)
    column = lines.columns[0]
    if not folder.qualified().startswith(_LOCAL_FILE_SCHEME):
        lines.write.partitionBy(column).text(path)
        return
    if folder.exists():
        raise FileExistsError(path)
    root = folder.qualified().removeprefix(_LOCAL_FILE_SCHEME)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(cells.to_pylist() for cells in batch.columns))
        )
        for name, texts in groupby(rows, itemgetter(0)):
            # A repeated task gives its finished file the same name, so no file is doubled or left half written.
            draft = Path(root, f"{column}={name}", f".draft-{uuid.uuid4().hex}")
            draft.parent.mkdir(parents=True, exist_ok=True)
            with draft.open("xb") as file:
                file.writelines(text + b"\n" for _, text in texts)
            draft.replace(draft.with_name("part-00000.txt"))
        yield from ()

    encoded = lines.toDF("name", "text").selectExpr(
        "name", "CAST(coalesce(text, '') AS BINARY) AS text"
    )
    encoded.mapInArrow(write, "name string").write.format("noop").mode("append").save()
    folder.touch("_SUCCESS")
