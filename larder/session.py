"""Session settings and shared storage locations.

All calendar fields (order date, hour, weekday) are defined in UTC, so every job
runs with a UTC session time zone. Jobs that write intermediate tables,
checkpoints or models put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); a local fallback is created only for local-mode
sessions such as tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[int, str] = {}


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session interpret and render timestamps in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Root folder for job outputs, state and checkpoints.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Only a local-mode
    session without that setting gets a fresh folder of its own, which is then
    also registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; "
            "larder keeps its tables and stream progress there"
        )
    key = id(sc)
    if key not in _LOCAL_ROOT:
        root = tempfile.mkdtemp(prefix="larder-")
        _LOCAL_ROOT[key] = root
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return _LOCAL_ROOT[key]


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared root; ``fresh`` adds a unique run folder."""
    pieces = [shared_root(spark), "larder", *parts]
    if fresh:
        pieces.append(uuid.uuid4().hex)
    return "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate(pieces))
