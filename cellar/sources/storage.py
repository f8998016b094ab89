"""Where jobs keep their outputs, and safe folder replacement.

Outputs live under one shared root that every executor can reach:

1. the session setting ``spark.cellar.root`` when it is set;
2. otherwise ``<spark.checkpoint.dir>/cellar``, the shared folder the cluster
   names for checkpoints;
3. otherwise (a bare local session, as in tests) ``<spark.sql.warehouse.dir>/cellar``,
   which then also becomes the checkpoint folder.

File-system work goes through the Hadoop ``FileSystem`` of the path, so the
same code runs on HDFS, object stores and local disks.

Replacing a folder never deletes its earlier content: the new content is
written to a hidden staging folder beside the target, and only after that
write succeeds is the old folder moved into a hidden ``_replaced`` archive and
the staging folder renamed into place. A reader sees the old folder or the
new one, never a mix of both.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

ROOT_SETTING = "spark.cellar.root"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from the shared root if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    target = configured or join(_warehouse_root(spark), "checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def _warehouse_root(spark: SparkSession) -> str:
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return join(warehouse, "cellar")


def shared_root(spark: SparkSession) -> str:
    """Root folder of all job outputs (see the module docstring for the order)."""
    explicit = _conf(spark, ROOT_SETTING)
    if explicit:
        return explicit.rstrip("/")
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        return join(configured, "cellar")
    return _warehouse_root(spark)


def join(*parts: str) -> str:
    head, *rest = parts
    out = head.rstrip("/")
    for p in rest:
        out = f"{out}/{p.strip('/')}"
    return out


def fingerprint(*parts: str) -> str:
    """Short stable tag of some inputs, used to keep per-input state apart."""
    return hashlib.sha1("\0".join(parts).encode("utf-8")).hexdigest()[:12]


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically: write a hidden temporary file, then rename it."""
    fs, p = _path(spark, path)
    parent = p.getParent()
    fs.mkdirs(parent)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(parent, f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; an error if there is one already, so only one of several writers succeeds."""
    fs, p = _path(spark, path)
    fs.mkdirs(p.getParent())
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def file_versions(df: DataFrame) -> list[str]:
    """Path, length and change time of every file that ``df`` reads, in order of path."""
    out = []
    for path in sorted(df.inputFiles()):
        fs, p = _path(df.sparkSession, path)
        status = fs.getFileStatus(p)
        out.append(f"{path} {status.getLen()} {status.getModificationTime()}")
    return out


def folder_files(spark: SparkSession, path: str) -> list[str]:
    """Name, length and change time of every file in a folder, in order of name."""
    fs, p = _path(spark, path)
    return sorted(f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(p))


def staging_path(target: str) -> str:
    """A fresh hidden folder beside ``target`` to write new content into."""
    parent, _, name = target.rstrip("/").rpartition("/")
    return join(parent, f"_staging-{name}-{uuid.uuid4().hex}")


def archive(spark: SparkSession, target: str) -> str:
    """Move a folder into ``_replaced/`` beside it, where readers no longer find it; returns its new place."""
    parent, _, name = target.rstrip("/").rpartition("/")
    archived = join(parent, "_replaced", f"{name}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}")
    fs, src = _path(spark, target)
    _, dst = _path(spark, archived)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {target} aside")
    return archived


def publish(spark: SparkSession, staging: str, target: str) -> str | None:
    """Move a fully written ``staging`` folder to ``target``.

    An existing ``target`` is first moved into ``<parent>/_replaced/`` (kept,
    not deleted), and its new location is returned. Returns ``None`` when there
    was nothing to replace.
    """
    fs, src = _path(spark, staging)
    _, dst = _path(spark, target)
    fs.mkdirs(dst.getParent())
    archived = archive(spark, target) if fs.exists(dst) else None
    if not fs.rename(src, dst):
        if archived is not None:
            fs.rename(_path(spark, archived)[1], dst)
        raise OSError(f"could not publish {staging} as {target}")
    return archived


def publish_once(spark: SparkSession, staging: str, target: str) -> bool:
    """Move ``staging`` to ``target`` unless ``target`` already exists.

    Used for outputs that are complete once they exist, such as one
    micro-batch's files: a retried batch finds its output already published.
    Returns whether this call published it. A staging folder that lost the
    race is left in place; it was made by this run and holds a duplicate.
    """
    fs, src = _path(spark, staging)
    _, dst = _path(spark, target)
    if fs.exists(dst):
        discard(spark, staging)
        return False
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {target}")
    return True


def discard(spark: SparkSession, staging: str) -> None:
    """Delete a staging folder this run created (and only that)."""
    fs, p = _path(spark, staging)
    name = str(p.getName())
    if not name.startswith("_staging-"):
        raise ValueError(f"refusing to delete {staging}: not a staging folder")
    if fs.exists(p):
        fs.delete(p, True)
