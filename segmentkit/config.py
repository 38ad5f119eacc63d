"""Where jobs keep the tables they write.

Jobs that persist state (snapshots, pruned tables, splits, stream checkpoints) write
under the shared folder the cluster names in ``spark.checkpoint.dir``. The folder is
read from the session. Only a local-mode session without the setting gets a fresh
temporary folder of its own; on a cluster the setting is required.
"""

from __future__ import annotations

import functools
import hashlib
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="segmentkit-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not spark.sparkContext.getCheckpointDir():
        # DataFrame.checkpoint writes through the SparkContext, so it must know the folder too.
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@functools.lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """A digest of the library's own source, so stored results of older code are not reused."""
    root = Path(__file__).resolve().parent
    digest = hashlib.sha1()
    for path in sorted(root.rglob("*")):
        if path.suffix in {".py", ".sql"}:
            digest.update(path.relative_to(root).as_posix().encode("utf-8"))
            digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def stable_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for ``job`` that is the same on every run of this code over the same inputs."""
    digest = hashlib.sha1("\x1f".join((code_fingerprint(), *inputs)).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/segmentkit/{job}/{digest}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, never-used folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/segmentkit/{job}/run-{uuid.uuid4().hex}"
