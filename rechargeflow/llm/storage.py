"""Intermediate tables in the cluster's shared folder.

A stored table cuts the lineage of what follows: when executors are lost, later
steps read the files again instead of repeating the work before them.
"""

from __future__ import annotations

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Lets Spark remove a finished write's shuffle files at once, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that stored() made, by the tables that read them.
_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session, which
    shares its disk with itself, may go without; it gets a new scratch folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _made[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that stored() returned, once nothing reads it any more."""
    jvm, session = table.sparkSession._jvm, table.sparkSession._jsparkSession
    path = jvm.org.apache.hadoop.fs.Path(_made.pop(table))
    path.getFileSystem(session.sessionState().newHadoopConf()).delete(path, True)
