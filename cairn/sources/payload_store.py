"""Files written once from Spark tasks to any file system that Arrow reaches."""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Ship these functions to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_once(root: str, path: str, body: bytes) -> bool:
    """Write ``body`` to ``root``/``path`` unless something is there; readers never see a part of it.

    ``root`` is a folder or a URI of any file system that Arrow reaches, such as HDFS or an object store.
    """
    system, base = fs.FileSystem.from_uri(re.sub("^file:/+", "/", root))
    full = f"{base.rstrip('/')}/{path}"
    if system.get_file_info(full).type != fs.FileType.NotFound:
        return False
    system.create_dir(full.rsplit("/", 1)[0], recursive=True)
    part = f"{full}.part-{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        out.write(body)
    system.move(part, full)
    return True


def writer(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over (path, body): writes each row's file and tells whether it was new."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [write_once(root, path.as_py(), body.as_py()) for path, body in zip(*batch.columns, strict=True)]
            yield pa.RecordBatch.from_pydict({"written": pa.array(done, pa.bool_())})
    return write
