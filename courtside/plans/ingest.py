"""Archive ingest jobs: unpack, skip unused datasets, land in bronze, parse CSV.

Each function takes ``(spark, raw_dir)`` and reads the archive listing table
``source_archives`` (one row per landed file with its bytes), the same shape
``spark.read.format("binaryFile")`` gives for files in storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.contracts import SILVER_PLAYER, names
from courtside.session import new_work_folder
from courtside.sources import archives
from courtside.sources.raw import read_raw
from courtside.sources.staging import staged

# Text columns of the player totals CSV, in file order.
PLAYER_CSV_COLUMNS = [c for c in names(SILVER_PLAYER) if c != "ingest_date"]


def _files(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "source_archives")


def unpack_archive_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every file member of every readable archive, with its exact bytes."""
    return archives.archive_members(_files(spark, raw_dir))


def unreadable_archive_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Landed files that are not complete ZIP archives, with the reason."""
    return archives.unreadable_archives(archives.unpack_archives(_files(spark, raw_dir)))


def archive_base_name_collisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Months in which two landed members share a base name, such as an old copy of a dataset."""
    landed, _unreadable = archives.bronze_members(_files(spark, raw_dir), contents=False)
    return archives.base_name_collisions(landed)


def exclude_unused_datasets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The member list without the six unused award, draft and abbreviation datasets."""
    members = archives.archive_members(_files(spark, raw_dir))
    return archives.exclude_datasets(members).select("archive", "member", "dataset")


def _player_csv(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame]:
    slices = archives.text_slices(_files(spark, raw_dir))
    return archives.parse_csv_members(slices.filter(archives.base_name("member") == "Player Totals.csv"), PLAYER_CSV_COLUMNS)


def read_bronze_player_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Player totals CSV members parsed into all-text rows; malformed lines left out."""
    return _player_csv(spark, raw_dir)[0]


def player_csv_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines of the player totals CSV members whose field count differs from the header."""
    return _player_csv(spark, raw_dir)[1]


def land_archives(files: DataFrame, bronze_root: str) -> dict[str, str]:
    """Land archive members in bronze and write the run's reports beside them.

    Members go to ``ingest_date=/dataset=`` folders (only the landed months
    are replaced). Unreadable archives and base-name collisions are written
    to ``_reports/<month-range>/`` under the bronze root, a folder that
    readers of the members skip.
    """
    with staged(archives.text_slices(archives.zip_files(files))) as unpacked:
        landed, unreadable = archives.split_members(unpacked)
        months = sorted(r[0] for r in landed.select("ingest_date").distinct().collect())
        archives.land_bronze(landed, bronze_root)
        tag = f"{months[0]}_{months[-1]}" if months else "empty"
        reports = {
            "unreadable": f"{bronze_root}/_reports/{tag}/unreadable",
            "collisions": f"{bronze_root}/_reports/{tag}/collisions",
        }
        unreadable.repartition(1).write.mode("overwrite").parquet(reports["unreadable"])
        archives.base_name_collisions(landed).repartition(1).write.mode("overwrite").parquet(reports["collisions"])
    return reports


def land_archives_to_bronze(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land every month's archives in a fresh bronze folder and read the members back."""
    root = new_work_folder(spark, "bronze")
    land_archives(_files(spark, raw_dir), root)
    return archives.read_bronze(spark, root)
