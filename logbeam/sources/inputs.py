"""Whether what a job has stored still fits the files it was made from.

Beside its results a job keeps a list of its input files with length and
modification time.  If files were only added, incremental jobs carry on; if
one has changed or gone, they start afresh in a new folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from logbeam.sources.files import _fs_and_path, path_exists
from logbeam.sources.tables import table_path
from logbeam.sources.workspace import job_root


def input_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Length and modification time of every data file at or below ``path``."""
    fs, root = _fs_and_path(spark, path)
    listing, files = fs.listFiles(root, True), {}
    while listing.hasNext():
        status = listing.next()
        if not status.getPath().getName().startswith(("_", ".")):
            files[status.getPath().toString()] = f"{status.getLen()} {status.getModificationTime()}"
    return files


def recorded(spark: SparkSession, root: str) -> dict:
    """The record in ``root``: ``files`` and ``folder``; empty if there is none."""
    path = f"{root}/input"
    return json.loads(spark.read.text(path).first()[0]) if path_exists(spark, f"{path}/_SUCCESS") else {}


def record(spark: SparkSession, root: str, files: dict[str, str], folder: str = "") -> None:
    line = json.dumps({"files": files, "folder": folder})
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("overwrite").text(f"{root}/input")


def is_current(spark: SparkSession, root: str, data_dir: str, table: str) -> bool:
    """True if what ``root`` holds was made from exactly the table's present files."""
    return recorded(spark, root).get("files") == input_files(spark, table_path(data_dir, table))


def incremental_root(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    """Folder in which an incremental job goes on, or a new one if earlier input changed or vanished."""
    root = job_root(spark, job, data_dir)
    files, known = input_files(spark, table_path(data_dir, table)), recorded(spark, root)
    kept = known and all(files.get(path) == state for path, state in known["files"].items())
    folder = known["folder"] if kept else uuid.uuid4().hex
    if known.get("files") != files:
        record(spark, root, files, folder)
    return f"{root}/{folder}"
