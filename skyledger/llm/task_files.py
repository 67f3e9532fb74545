"""File I/O for Spark tasks on shared storage, addressed by fully qualified URIs.

Mounted file systems are accessed directly. HDFS and object stores are accessed through Arrow.
"""

import fcntl
import hashlib
import re
import shutil
import uuid
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

_CACHED_PREFIX = "cached:"
_COPY_BUFFER_BYTES = 8 << 20


def is_mounted(uri: str) -> bool:
    """Return whether a URI uses ``file:``, which is assumed to be mounted on every node."""
    return uri.startswith("file:")


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if is_mounted(uri):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_file_atomically(uri: str, *chunks) -> None:
    """Write to a temporary file and move it into place, so that task retries are safe."""
    filesystem, path = _locate(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)


def pack_arrays(arrays: Mapping[str, np.ndarray]) -> pa.Buffer:
    """Serialise named one-dimensional arrays as an uncompressed, single-row Arrow IPC file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(v)], v)
            for name, v in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue()


def unpack_arrays(content: pa.Buffer | bytes) -> dict[str, np.ndarray]:
    """Deserialise the output of ``pack_arrays`` without copying."""
    batch = pa.ipc.open_file(content).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Memory-map packed arrays in a ``get_mmap_uri`` folder. Only accessed pages use memory."""
    path = (
        _ensure_local_copy(uri.removeprefix(_CACHED_PREFIX))
        if uri.startswith(_CACHED_PREFIX)
        else _locate(uri)[1]
    )
    with pa.memory_map(path) as source:
        return unpack_arrays(source.read_buffer())


def get_mmap_uri(folder: str) -> str:
    """Return the URI for memory-mapping files in a fully written, uniquely named folder.

    Remote files cannot be memory-mapped, so tasks cache them on their executor on demand.
    """
    return folder if is_mounted(folder) else _CACHED_PREFIX + folder


def _ensure_local_copy(uri: str) -> str:
    """Cache a file in this executor's Spark application directory and return its local path.

    An executor's workers share one copy: the first downloads it while the others wait on a lock.
    """
    cache_dir = Path(SparkFiles.getRootDirectory(), "skyledger-cache")
    cache_dir.mkdir(exist_ok=True)
    local_path = cache_dir / hashlib.sha256(uri.encode()).hexdigest()
    with local_path.with_suffix(".lock").open("w") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        if not local_path.exists():
            temp_path = local_path.with_suffix(".draft")
            with open_file(uri) as source, temp_path.open("wb") as target:
                shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)
            temp_path.rename(local_path)
    return str(local_path)
