"""Session settings and the shared working folder.

All jobs work in UTC.  Jobs that write intermediate tables, checkpoints or
stream state put them under the folder named by ``spark.checkpoint.dir``, which
a cluster points at shared storage.  Only a local-mode session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Timestamps without a zone are read and written as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one is given a fresh temporary folder; on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="cardrisk-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_cleared(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop the shuffle files of each query that is made and run in this block as soon as it ends."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, True)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Operators that run Python functions on executors call this.  The package
    goes out as a zip file, which Spark hands to executors on other machines.
    """
    import cardrisk

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(cardrisk.__file__).resolve().parent
    packed = f"{tempfile.mkdtemp(prefix='cardrisk-package-')}/cardrisk.zip"
    with ZipFile(packed, "w") as z:
        for file in sorted(package.rglob("*.py")):
            z.write(file, file.relative_to(package.parent))
    sc.addPyFile(packed)
    _SHIPPED.add(sc.applicationId)
