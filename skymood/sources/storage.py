"""Where jobs keep their own files, a one-writer lock, and versions that readers never miss.

Jobs write models, scored tables, summaries and stream checkpoints under the
shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import contextlib
import tempfile
import threading
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``.

    A local-mode session without that setting gets a fresh folder, made
    once per application. On a cluster the setting is required, since a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="skymood-")
        sc.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path unique to this run of job ``name`` (not yet created)."""
    return f"{work_root(spark)}/skymood/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and those above it, where they are missing."""
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, such as a table of several part files."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table folder was written to its end."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def table_state(spark: SparkSession, path: str) -> tuple:
    """The files below a path with their sizes and times; it changes when the table does."""
    p, fs = _fs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def _new_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file, unless it exists. Of several writers at once, one succeeds."""
    p, fs = _fs(spark, path)
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system looks and creates in two steps; the operating system does both in one.
        return bool(spark.sparkContext._jvm.java.io.File(p.toUri().getPath()).createNewFile())
    try:
        fs.create(p, False).close()
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    return True


def _names(spark: SparkSession, folder: str) -> dict[str, int]:
    """The names in a folder with their times in milliseconds."""
    p, fs = _fs(spark, folder)
    return {st.getPath().getName(): st.getModificationTime() for st in fs.listStatus(p)}


# A writer lock not renewed for this long is taken to belong to a job that died.
STALE_LOCK_SECONDS = 6 * 3600


@contextlib.contextmanager
def _renewed(spark: SparkSession, path: str, every: float) -> Iterator[None]:
    """Write the empty file ``path`` anew every so many seconds, and remove it at the end."""
    renewal, fs = _fs(spark, path)
    done = threading.Event()

    def renew() -> None:
        while not done.wait(every):
            # One failed write is made good by the next.
            with contextlib.suppress(Py4JJavaError):
                fs.create(renewal, True).close()

    thread = threading.Thread(target=renew, daemon=True)
    thread.start()
    try:
        yield
    finally:
        done.set()
        thread.join()
        fs.delete(renewal, False)


@dataclass(frozen=True)
class WriterLock:
    """A writer's claim. Every later claim on the same target has a higher ``number``."""

    spark: SparkSession
    folder: str
    number: int

    def check(self) -> None:
        """Raise an error if another writer has taken over, as after a long pause."""
        if path_exists(self.spark, f"{self.folder}/{self.number + 1:010d}"):
            raise RuntimeError(f"another writer has taken over {self.folder}")


@contextlib.contextmanager
def exclusive(spark: SparkSession, target: str, stale_after: float = STALE_LOCK_SECONDS,
              owner: str | None = None) -> Iterator[WriterLock]:
    """Hold the writer lock of ``target`` (a table or summary folder), or fail at once.

    Claims are numbered files in ``<target>.locks``. A claim is made by creating
    the file after the last one, which only one writer can do; times and names
    play no part. The last claim holds until its writer marks it as done. Of a
    writer that died, it holds until it was not renewed for ``stale_after``
    seconds. A job may name itself as ``owner`` if one run of it is active at a
    time; after a crash its next run then goes on at once. Claims stay, so
    numbers only grow, and a late writer can ``check`` whether it was replaced.
    """
    folder = f"{target.rstrip('/')}.locks"
    make_folder(spark, folder)
    mark = f".by-{zlib.crc32(owner.encode()):08x}" if owner else None
    names = _names(spark, folder)
    last = max((int(name[:10]) for name in names if name[:10].isdigit()), default=0)
    claim = f"{last:010d}"
    if last and f"{claim}.done" not in names and (mark is None or claim + mark not in names):
        probe, fs = _fs(spark, f"{folder}/now-{uuid.uuid4().hex}")
        fs.create(probe, False).close()
        now = fs.getFileStatus(probe).getModificationTime()
        fs.delete(probe, False)
        if now - max(names.get(claim, 0), names.get(f"{claim}.renewed", 0)) <= stale_after * 1000:
            raise RuntimeError(f"another writer holds {target}")
    lock = WriterLock(spark, folder, last + 1)
    mine = f"{folder}/{lock.number:010d}"
    if not _new_file(spark, mine):
        raise RuntimeError(f"another writer holds {target}")
    try:
        if mark:
            _new_file(spark, mine + mark)
        with _renewed(spark, f"{mine}.renewed", stale_after / 4):
            yield lock
    finally:
        _new_file(spark, f"{mine}.done")


def version_path(path: str, number: int) -> str:
    """The folder of version ``number`` of what is published at ``path``."""
    return f"{path.rstrip('/')}/v{number:010d}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the last complete version below ``path``, or None.

    A version counts from the moment that Spark marks its folder as complete,
    and no version is changed or removed later. So a reader gets the version
    before or the new one, never none, even after a crash.
    """
    p, fs = _fs(spark, f"{path.rstrip('/')}/v*/_SUCCESS")
    found = [st.getPath().getParent().getName() for st in fs.globStatus(p) or []]
    return f"{path.rstrip('/')}/{max(found)}" if found else None
