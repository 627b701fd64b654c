"""Tables that are replaced as a whole: readers see the old version or the new one, never a mix.

Every version has a folder of its own. A small log names the versions in the order of
their release, and the last entry is current. It is written last, as one new file, so a
failed run leaves the old version in place. Older versions stay until the storage's own
rules remove them, which lets running queries finish.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "number long, version string"


def _releases(spark: SparkSession, root: str) -> list:
    """The latest entry of the log, if there is any."""
    try:
        log = spark.read.schema(LOG).parquet(f"{root}/releases")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return log.orderBy(F.desc("number"), F.desc("version")).limit(1).collect()


def new_version(root: str) -> str:
    """A folder for the tables of a version that is still to be written."""
    return f"{root}/versions/{uuid.uuid4().hex}"


def release(spark: SparkSession, root: str, version: str) -> None:
    """Make a completely written version the current one."""
    last = _releases(spark, root)
    entry = [(last[0].number + 1 if last else 1, version.rsplit("/", 1)[1])]
    spark.createDataFrame(entry, LOG).coalesce(1).write.mode("append").parquet(f"{root}/releases")


def current_version(spark: SparkSession, root: str) -> str:
    """The folder of the current version."""
    last = _releases(spark, root)
    if not last:
        raise FileNotFoundError(f"nothing has been released in {root}")
    return f"{root}/versions/{last[0].version}"


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the current version."""
    return spark.read.parquet(f"{current_version(spark, root)}/{table}")
