"""File-level sources and sinks: folder listings, one text file per row, and
manifests and scripts read from text files.

Listings go through Hadoop's FileSystem, so they work on any store the
cluster reads.  Per-row text files are written by the executors (Arrow
batches through ``mapInPandas``), never through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_analytics.functions.text import strip_whitespace


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def rename_path(spark: SparkSession, source: str, target: str) -> bool:
    """Move a file or folder (atomic on HDFS-like stores); creates the
    target's parent.  Returns False when the target already exists."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    if fs.exists(dst):
        return False
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created (recursive)."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if missing)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def arrow_uri(spark: SparkSession, path: str) -> str:
    """``path`` on the store where Spark would look for it, as a URI that Arrow understands."""
    fs, jpath = _fs_and_path(spark, path)
    scheme, rest = fs.makeQualified(jpath).toString().split(":", 1)
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return f"{scheme}:{rest}" if rest.startswith("//") else f"{scheme}://{rest}"


def inside_folder(path: str) -> str:
    """``path`` with the parts ``.``, ``..`` and the empty one encoded, so that it cannot leave its folder."""
    return "/".join(part.replace(".", "%2E") or "%00" if part in ("", ".", "..") else part for part in path.split("/"))


def write_text_files(df: DataFrame, root: str, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Write each row's text to ``root/<path>`` (UTF-8), from the executors.

    Returns ``(path, bytes)`` per written file, lazily: the files are written
    when that result is evaluated.  Rewriting a file with the same text is
    harmless, so a retried task leaves the same files.  Names that would lead
    out of ``root`` are encoded (see :func:`inside_folder`).
    """
    uri = arrow_uri(df.sparkSession, root)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = pafs.FileSystem.from_uri(uri)
        made: set[str] = set()
        for batch in batches:
            sizes = []
            for rel, text in zip(batch[path_col], batch[text_col]):
                target = f"{base}/{inside_folder(rel)}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    filesystem.create_dir(parent, recursive=True)
                    made.add(parent)
                data = (text or "").encode("utf-8")
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({"path": batch[path_col].to_numpy(), "bytes": sizes})

    return df.select(path_col, text_col).mapInPandas(write, "path string, bytes long")


def blank_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path)`` of every file without any bytes under ``root``, with the path below it.

    Folders are listed by the executors, one level of the tree after another;
    each level's listing is checkpointed, and none passes through the driver.  Names
    starting with '_' or '.' are left out, as Spark's readers do.
    """
    from workforce_analytics.session import checkpoint_root

    checkpoint_root(spark)
    uri = arrow_uri(spark, root)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch["path"]:
                entries = filesystem.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/")))
                rows = [(f"{folder}/{e.base_name}".lstrip("/"), e.type == pafs.FileType.Directory, e.size)
                        for e in entries if e.base_name[0] not in "_."]
                yield pd.DataFrame(rows, columns=["path", "folder", "bytes"])

    folders, blank = spark.createDataFrame([("",)], "path string"), []
    while not blank or not folders.isEmpty():
        # A folder with many others in it is listed by one task; those are then dealt to all tasks.
        level = folders.repartition("path").mapInPandas(listed, "path string, folder boolean, bytes double").checkpoint()
        folders = level.where("folder").select("path")
        blank.append(level.where("NOT folder AND bytes = 0").select("path"))
    return reduce(DataFrame.union, blank)


def read_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every text file under ``root`` as ``(path, text)``, with the path below it; line ends become LF.

    Spark's readers leave out files without any bytes; those are listed by
    :func:`blank_files` and get an empty text.
    """
    fs, jpath = _fs_and_path(spark, root)
    skipped = len(fs.makeQualified(jpath).toUri().getPath()) + 2
    uri = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    path = F.regexp_replace(F.url_decode(uri), r"^[\w+.-]+:(//[^/]*)?(?=/)", "")
    texts = spark.read.text(root, wholetext=True, recursiveFileLookup=True).select(
        F.substring(path, F.lit(skipped), F.length(path)).alias("path"), F.regexp_replace("value", "\r\n?", "\n").alias("text"))
    return texts.unionByName(blank_files(spark, root).withColumn("text", F.lit("")))


def read_manifest_files(spark: SparkSession, root: str) -> DataFrame:
    """Release note files as manifest rows ``(release_id, line_no, line)``.

    Each file is one release, named by its path below ``root``; lines keep their
    order and every line (blank ones too) becomes a row.
    """
    lines = read_texts(spark, root).select(
        F.col("path").alias("release_id"), F.posexplode(F.split("text", "\n", -1)).alias("_pos", "line"))
    return lines.select("release_id", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def read_manifest_paths(spark: SparkSession, root: str) -> DataFrame:
    """Release note files as ordered, stripped, non-blank path lists."""
    rows = read_manifest_files(spark, root).select(
        "release_id", "line_no", strip_whitespace(F.col("line")).alias("path")
    )
    return rows.where(F.length("path") > 0)


def read_script_files(spark: SparkSession, root: str) -> DataFrame:
    """Every script under ``root`` as ``(path, body)``, blank files included."""
    return read_texts(spark, root).withColumnRenamed("text", "body")
