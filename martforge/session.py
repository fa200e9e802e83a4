"""Session helpers: recommended settings and the shared work folder.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a fresh
private folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams remember every sale id: on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "martforge", **conf: str) -> SparkSession:
    """Create or reuse a session with AQE, skew-join splitting, UTC and ANSI mode on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). A local-mode
    session with neither gets a new private folder; any other session must name one.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="martforge-")
    sc.setCheckpointDir(root)
    return str(sc._jsc.sc().getCheckpointDir().get()).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/martforge/{label}-{uuid.uuid4().hex[:12]}"
