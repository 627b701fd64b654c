"""Reading Markdown documentation straight from storage."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Document types, keyed by a marker found in the file's path.
DOCUMENT_TYPES = ["table_dictionary", "metric_definition", "join_rules", "business_rules",
                  "example_query"]


def read_markdown_documents(spark: SparkSession, path: str,
                            type_by_name: dict[str, str] | None = None) -> DataFrame:
    """One row per Markdown file under ``path``: ``source``, ``document_type``, ``text``.

    Each file is read whole as UTF-8. The type comes from ``type_by_name``
    (file name to type) when given, else from the first known type name that
    appears in the file's path (plural forms included); otherwise NULL.
    """
    raw = (spark.read.text(path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.md")
           .select(F.col("_metadata.file_path").alias("source"), F.col("value").alias("text")))
    name = F.element_at(F.split("source", "/"), -1)
    if type_by_name:
        lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(type_by_name.items())])
        doc_type = F.try_element_at(lookup, name)
    else:
        doc_type = F.lit(None).cast("string")
        for t in reversed(DOCUMENT_TYPES):
            stem = t.rstrip("s")
            doc_type = F.when(F.lower("source").contains(stem), F.lit(t)).otherwise(doc_type)
    return raw.select("source", doc_type.alias("document_type"), "text")


def read_listed_documents(spark: SparkSession, folder: str, listed: DataFrame) -> DataFrame:
    """The Markdown files in ``folder`` that ``listed`` names, whole and unchanged.

    ``listed`` has ``file`` (a path below ``folder``), ``source`` and
    ``document_type``. Returns ``source``, ``document_type`` and ``text``. A listed
    file that is missing is an error; files that are not listed are ignored.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = path(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    # Spark reports a file's address with escapes, where a plus sign stands for itself.
    address = F.replace(F.regexp_replace("_metadata.file_path", "^[^/:]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B"))
    below = F.substr(F.url_decode(address), F.lit(len(files.makeQualified(root).toUri().getPath()) + 2)).alias("file")
    texts = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    unread = listed.select("file").distinct().join(texts.select(below), "file", "left_anti")
    # Spark passes over empty files, which are there all the same.
    for row in unread.toLocalIterator():
        if not files.exists(path(root, row.file)):
            raise FileNotFoundError(f"{row.file} is listed but not in {folder}")
    return listed.join(texts.select(below, F.col("value").alias("text")), "file").select("source", "document_type", "text")
