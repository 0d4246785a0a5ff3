"""Image archive members: EAN-sharded logical paths, orphans and routing."""

from __future__ import annotations

import hashlib
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import lpad_to
from ..session import ship_package
from ..state import TableStore
from . import archives

IMAGE_SUFFIX = "JPG"
ORPHAN_NAME = r"^EAN_([0-9]{10,13})\.(jpg|JPG)$"


def image_ean(member: Column) -> Column:
    return F.split_part(member, F.lit("_"), F.lit(2))


def image_extension(member: Column) -> Column:
    """Lower-cased part of the fourth ``_`` field after its first dot."""
    fourth = F.split_part(member, F.lit("_"), F.lit(4))
    dot = F.instr(fourth, ".")
    return F.when(dot > 0, F.lower(F.substring(fourth, dot + 1, 1 << 20))).otherwise(F.lit(""))


def is_image_member(member: Column) -> Column:
    """Members that count as images: ending in ``JPG`` (case-sensitive) with at least four ``_`` fields."""
    return F.coalesce(member.endswith(IMAGE_SUFFIX) & (F.size(F.split(member, "_")) >= 4), F.lit(False))


def logical_path(ean: Column, ext: Column) -> Column:
    """``<last 3 EAN characters>/EAN_<EAN padded to 13>.<ext>``."""
    return F.concat(F.right(ean, F.lit(3)), F.lit("/EAN_"), lpad_to(ean, 13), F.lit("."), ext)


def ingest_image_files(files: DataFrame, keep_position: bool = False) -> DataFrame:
    """One row per logical path: the last member in arrival order (archive, position) wins.

    Adds ``shard`` (the path's folder) so the stored files can be written
    partitioned by it.
    """
    images = files.filter(is_image_member(F.col("member")))
    ean = image_ean(F.col("member"))
    rows = images.select(logical_path(ean, image_extension(F.col("member"))).alias("path"), ean.alias("ean"),
                         "archive", "position", "member", "size_bytes")
    best = rows.groupBy("path").agg(F.max(F.struct("archive", "position", "ean", "member", "size_bytes")).alias("w"))
    extra = ["w.position"] if keep_position else []
    return best.select("path", "w.ean", "w.archive", *extra, "w.member", "w.size_bytes",
                       F.split_part(F.col("path"), F.lit("/"), F.lit(1)).alias("shard"))


def store_pictures(store: TableStore, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the pictures among listed archive members; returns the picture table and the members that could not be read.

    The last member in arrival order (archive, position, archive path) wins a
    logical path, whatever round brings it. Winners are chosen by name first;
    then only their bytes are copied, each to ``<store>/picture_files/<run>/<logical
    path>``. The table names each picture's ``file`` and is published when all
    are there, so readers never meet a missing or half-written one.
    """
    named = members.where("error is null").where(is_image_member(F.col("member"))).withColumn("ean", image_ean(F.col("member")))
    fresh = named.select(logical_path(F.col("ean"), image_extension(F.col("member"))).alias("logical"), "archive", "position",
                         F.col("path").alias("source"), "ean", "member", "size", F.lit(None).cast("string").alias("file"))
    held = store.read("pictures")
    both = fresh if held is None else fresh.unionByName(held.withColumnRenamed("path", "logical"))
    best = both.groupBy("logical").agg(F.max(F.struct("archive", "position", "source", "file", "ean", "member", "size")).alias("w"))
    best = best.select("logical", "w.*").checkpoint()
    folder = f"{store.root}/picture_files/{uuid.uuid4().hex}"
    won = best.where("file is null").drop("file")
    copied = archives.copy_members(won.select(F.col("source").alias("path"), "archive", "member", "position", "size", "ean",
                                              F.lit(None).cast("string").alias("error"), F.col("logical").alias("target")), folder).checkpoint()
    columns = ["path", "archive", "position", "source", "ean", "member", "size", "file"]
    kept = best.where("file is not null").withColumnRenamed("logical", "path").select(columns)
    fresh = copied.where("error is null").withColumnsRenamed({"path": "source", "target": "path"}).select(columns)
    # Where a winner cannot be read, the picture held before stays.
    lost = copied.where("error is not null")
    if held is not None:
        kept = kept.unionByName(held.join(lost.select(F.col("target").alias("path")), "path", "left_semi").select(columns))
    return store.publish("pictures", kept.unionByName(fresh)), lost.select("path", "error")


def read_back(pictures: DataFrame) -> DataFrame:
    """``path``, ``length`` and ``sha256`` of every stored picture, from the bytes in its file."""
    def run(batches):
        from ..sinks.files import resolve

        for batch in batches:
            found = []
            for path, file in zip(batch["path"], batch["file"]):
                filesystem, name = resolve(file)
                digest, length = hashlib.sha256(), 0
                with filesystem.open_input_stream(name) as stream:
                    while piece := stream.read(1 << 20):
                        digest.update(piece)
                        length += len(piece)
                found.append((path, length, digest.hexdigest()))
            yield pd.DataFrame(found, columns=["path", "length", "sha256"])

    ship_package(pictures.sparkSession)
    return pictures.select("path", "file").mapInPandas(run, "path string, length long, sha256 string")


def non_image_members(files: DataFrame) -> DataFrame:
    """Members of image archives that are not images, for the import report."""
    return files.filter(~is_image_member(F.col("member"))).select("archive", "position", "member")


def find_orphan_media(stored: DataFrame, listings: DataFrame) -> DataFrame:
    """Stored ``EAN_<10-13 digits>.jpg`` files whose digits no listing carries as ``gtin``; nothing is deleted."""
    name = F.substring_index(F.col("path"), "/", -1)
    digits = F.regexp_extract(name, ORPHAN_NAME, 1)
    candidates = stored.select("path", digits.alias("ean")).filter(F.col("ean") != "")
    gtins = listings.select(F.col("gtin").alias("ean")).filter(F.col("ean").isNotNull())
    return candidates.join(gtins, "ean", "left_anti").select("path", "ean")
