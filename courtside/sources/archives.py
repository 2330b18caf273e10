"""Source archives: unpacking, landing in bronze, and parsing landed CSV text.

Archives arrive as ZIP files, listed one row per file (``path`` and, unless the
path can be opened from the tasks, ``content``) - the shape of Spark's ``binaryFile`` source. A ZIP
is read by one task, as a stream: each member is first checked to its end, then
emitted in slices that end with a line. A slice knows its first line's number and
the member's header, so from there on a member is spread over the cluster and any slice
can be parsed alone.
"""

from __future__ import annotations

import codecs
import io
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from typing import IO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.codes import UNUSED_DATASETS
from courtside.sources.lake import replace_folder

_UNPACKED = "archive string, member string, n_bytes bigint, content binary, error string"
_SLICES = "archive string, member string, slice int, first_line bigint, header string, content string, n_bytes bigint, error string"
#: A slice of a member's text has about this size, or that of one line if it is longer.
SLICE_BYTES = 8 << 20
#: A header line is kept up to this length; longer first lines belong to members that are no tables.
_MOST_HEADER = 1 << 16
# Corrupt data, encrypted members and unknown compression each raise their own kind of error.
_DAMAGE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, EOFError, OSError, ValueError, KeyError, RuntimeError)


def _open_archive(path: str, content: bytes | None) -> IO[bytes]:
    """The archive's bytes: those given, or a stream from the file system that the path names."""
    if content is not None:
        return io.BytesIO(content)
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)


def _files_in(zf: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [info for info in zf.infolist() if not info.is_dir()]


def _unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Members of each archive in the batch; an unreadable archive yields one error row."""
    cols = ["archive", "member", "n_bytes", "content", "error"]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                with zipfile.ZipFile(_open_archive(path, content)) as zf:
                    rows = [(path, info.filename, info.file_size, zf.read(info), None) for info in _files_in(zf)]
            except _DAMAGE as err:
                rows = [(path, None, None, None, f"{type(err).__name__}: {err}")]
            if rows:
                yield pd.DataFrame(rows, columns=cols)


def unpack_archives(files: DataFrame, spread: bool = True) -> DataFrame:
    """Every file member of every archive with its bytes, plus one error row per unreadable file.

    An archive counts as readable only when all of its members read back with
    valid checksums, so a truncated or corrupted file yields no members.
    With ``spread`` the archives are first hashed by path over the cluster, so
    a listing stored in a few large partitions is still unpacked in parallel;
    a ``binaryFile`` read already gives one split per file and can skip it.
    A member becomes one value here; :func:`text_slices` has no such bound.
    """
    listing = _listing(files, spread)
    return listing.mapInPandas(_unpack_batches, _UNPACKED)


def _listing(files: DataFrame, spread: bool) -> DataFrame:
    content = F.col("content") if "content" in files.columns else F.lit(None).cast("binary")
    listing = files.select("path", content.alias("content"))
    return listing.repartition("path") if spread else listing


def _is_text(member: IO[bytes]) -> bool:
    """Read a member to its end, which checks its checksum; whether it is UTF-8."""
    decoder, text = codecs.getincrementaldecoder("utf-8")(), True
    while piece := member.read(1 << 20):
        try:
            if text:
                decoder.decode(piece)
        except UnicodeDecodeError:
            text = False
    try:
        return text and decoder.decode(b"", True) == ""
    except UnicodeDecodeError:
        return False


def _cut(member: IO[bytes], slice_bytes: int) -> Iterator[bytes]:
    """A member's bytes in slices that end with a line; at least one, which may be empty."""
    held, empty = bytearray(), True
    while piece := member.read(slice_bytes):
        searched = len(held)
        held += piece
        end = held.rfind(b"\n", searched) + 1
        if end:
            yield bytes(held[:end])
            del held[:end]
            empty = False
    if held or empty:
        yield bytes(held)


def _slice_rows(zf: zipfile.ZipFile, path: str, slice_bytes: int, contents: bool) -> Iterator[tuple]:
    checked = []
    for info in _files_in(zf):
        with zf.open(info) as member:
            checked.append((info, _is_text(member)))
    for info, text in checked:
        if not text:
            yield path, info.filename, None, None, None, None, None, f"{info.filename}: not UTF-8 text"
            continue
        with zf.open(info) as member:
            header = member.readline(_MOST_HEADER).decode("utf-8", "ignore").rstrip("\r\n")
        if not contents:
            yield path, info.filename, 0, 1, header, None, info.file_size, None
        else:
            line = 1
            with zf.open(info) as member:
                for n, data in enumerate(_cut(member, slice_bytes)):
                    yield path, info.filename, n, line, header, data.decode("utf-8"), len(data), None
                    line += data.count(b"\n")


def text_slices(files: DataFrame, spread: bool = True, slice_bytes: int = SLICE_BYTES, contents: bool = True) -> DataFrame:
    """The text of every member in slices, plus one row with an ``error`` for each unreadable archive or member.

    Columns: ``archive``, ``member``, ``slice`` (from 0), ``first_line`` (number of the slice's first
    line in the member), ``header`` (the member's first line), ``content``, ``n_bytes`` and ``error``.
    A task holds one slice of about ``slice_bytes`` at a time, whatever the member's size.
    Without ``contents`` there is one row per member, with its size and header and no text.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in _SLICES.split(", ")]
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    with zipfile.ZipFile(_open_archive(path, content)) as zf:
                        for row in _slice_rows(zf, path, slice_bytes, contents):
                            yield pd.DataFrame([row], columns=names)
                except _DAMAGE as err:
                    yield pd.DataFrame([(path, *[None] * 6, f"{type(err).__name__}: {err}")], columns=names)

    return _listing(files, spread).mapInPandas(run, _SLICES)


def archive_members(files: DataFrame) -> DataFrame:
    """Members of readable archives: ``archive, member, n_bytes, content``."""
    return unpack_archives(files).filter(F.col("error").isNull()).drop("error")


def unreadable_archives(unpacked: DataFrame) -> DataFrame:
    """Files that are not complete ZIP archives, with the reason."""
    return unpacked.filter(F.col("error").isNotNull()).select("archive", "error")


def base_name(member: str | F.Column = "member") -> F.Column:
    """The text after the last ``/`` of a member path."""
    c = F.col(member) if isinstance(member, str) else member
    return F.regexp_extract(c, r"([^/]*)$", 1)


def exclude_datasets(members: DataFrame, names: Sequence[str] = UNUSED_DATASETS) -> DataFrame:
    """Members whose base name is not one of ``names`` (exact, case-sensitive)."""
    named = members.withColumn("dataset", F.coalesce(base_name("member"), F.lit("")))
    return named.filter(~F.col("dataset").isin(list(names)))


def ingest_month(path: str | F.Column = "path") -> F.Column:
    """The ``YYYY-MM`` after ``ingest_month=`` in a landing path."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"ingest_month=(\d{4}-\d{2})", 1)


def split_members(unpacked: DataFrame, names: Sequence[str] = UNUSED_DATASETS) -> tuple[DataFrame, DataFrame]:
    """Slices to land, without the unused datasets, and what could not be read, of :func:`text_slices`.

    The month comes from the archive's path. A member that is not UTF-8 text is among the unreadable; the others land.
    """
    landed = exclude_datasets(unpacked.filter(F.col("error").isNull()), names).select(
        ingest_month("archive").alias("ingest_date"), "archive", "member", "dataset", "slice", "first_line", "header", "content", "n_bytes"
    )
    return landed, unreadable_archives(exclude_datasets(unpacked.filter(F.col("error").isNotNull()), names))


def zip_files(files: DataFrame) -> DataFrame:
    """The listed files that are named as archives; logs and notes lie among them."""
    return files.filter(F.col("path").endswith(".zip"))


def bronze_members(files: DataFrame, slice_bytes: int = SLICE_BYTES, contents: bool = True) -> tuple[DataFrame, DataFrame]:
    """What to land of these archives, and what could not be read (see :func:`split_members`)."""
    return split_members(text_slices(zip_files(files), slice_bytes=slice_bytes, contents=contents))


def base_name_collisions(landed: DataFrame) -> DataFrame:
    """Months in which two members share a base name (e.g. ``csv/old/Team Summaries.csv``)."""
    return (
        landed.groupBy("ingest_date", "dataset")
        .agg(F.count_distinct("archive", "member").alias("n_members"), F.sort_array(F.collect_set("member")).alias("members"))
        .filter(F.col("n_members") > 1)
    )


def land_bronze(landed: DataFrame, bronze_root: str) -> str:
    """Write members under ``ingest_date=<month>/dataset=<base name>`` folders.

    Each month being landed is replaced as a whole, so a dataset that left the
    archive leaves bronze too; every other month stays as it is, and a stop before the
    end leaves the earlier state. Nested members sharing a base name are kept apart by their full member path.
    """
    replace_folder(landed, bronze_root, ["ingest_date", "dataset"], whole="ingest_date")
    return bronze_root


def read_slices(spark: SparkSession, bronze_root: str, month: str | None = None, dataset: str | None = None) -> DataFrame:
    """Landed text in slices, optionally of one month and dataset (partition-pruned)."""
    schema = (
        "archive string, member string, slice int, first_line bigint, header string, content string, n_bytes bigint, "
        "ingest_date string, dataset string"
    )
    df = spark.read.schema(schema).option("basePath", bronze_root).parquet(bronze_root).filter(F.col("member").isNotNull())
    if month is not None:
        df = df.filter(F.col("ingest_date") == month)
    if dataset is not None:
        df = df.filter(F.col("dataset") == dataset)
    return df


def read_bronze(spark: SparkSession, bronze_root: str, month: str | None = None, dataset: str | None = None) -> DataFrame:
    """Landed members, one row each with its whole text; to parse large members, use :func:`read_slices`."""
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("slice", "content"))), lambda s: s["content"])
    members = read_slices(spark, bronze_root, month, dataset).groupBy("ingest_date", "archive", "member", "dataset")
    return members.agg(F.array_join(ordered, "").alias("content"), F.sum("n_bytes").alias("n_bytes"))


# Commas that are not inside double quotes.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _unquote(field: F.Column) -> F.Column:
    return F.when(
        field.rlike(r'^".*"$'), F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
    ).otherwise(field)


def split_csv_line(line: F.Column) -> F.Column:
    """The fields of one CSV line, quotes removed.

    Lines without a double quote - nearly all of them - take a plain comma
    split; only quoted lines pay for the quote-aware pattern.
    """
    plain = F.split(line, ",")
    quoted = F.transform(F.split(line, _FIELD_SPLIT), _unquote)
    return F.when(F.instr(line, '"') == 0, plain).otherwise(quoted)


def header_fields(header: str | F.Column = "header") -> F.Column:
    """The column names of a member's first line; a leading byte-order mark is dropped."""
    return split_csv_line(F.regexp_replace(header, "^\ufeff", ""))


def _spread_lines(slices: DataFrame, extra: Sequence[F.Column | str]) -> DataFrame:
    """One row per line, with its ``line_number``; slices are dealt over the cluster, lines stay where their slice is."""
    spread = slices.repartition("archive", "member", "slice")
    lines = spread.select("archive", "member", *extra, "first_line", F.posexplode(F.split("content", r"\r?\n")).alias("_pos", "_line"))
    return lines.withColumn("line_number", (F.col("first_line") + F.col("_pos")).cast("int")).drop("first_line", "_pos")


def parse_csv_members(
    slices: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split landed CSV text into all-text rows; lines with a wrong field count are quarantined.

    ``slices`` come from :func:`text_slices` or :func:`read_slices`.
    A leading byte-order mark is dropped, lines end in LF or CRLF, the first
    line is the header, and quoted fields lose their quotes. Each output row
    carries ``line_number`` (1 is the header) and one text column per name in
    ``columns``, looked up by its position in the member's own header.
    Columns named in ``carry`` (such as ``ingest_date``) are copied from the
    member to each of its rows.
    """
    carry = list(carry)
    header = slices.withColumn("_header", header_fields())
    places = F.array(*[F.array_position("_header", c).cast("int") - 1 for c in columns])
    lines = _spread_lines(header, [*carry, F.size("_header").alias("n_expected"), places.alias("_places")])
    fields = lines.filter((F.col("line_number") > 1) & (F.col("_line") != "")).withColumn("_fields", split_csv_line(F.col("_line")))
    ok = F.size("_fields") == F.col("n_expected")
    rows = fields.filter(ok).select(
        "archive", "member", *carry, "line_number", *[F.get("_fields", F.col("_places")[i]).alias(c) for i, c in enumerate(columns)]
    )
    quarantine = fields.filter(~ok).select("archive", "member", "line_number", F.size("_fields").alias("n_fields"), "n_expected")
    return rows, quarantine


def parse_json_members(slices: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Split landed JSON-lines text into all-text rows, one per non-empty line.

    Each line is read as a map from field name to text, so every value stays
    text (numbers keep their written form); absent fields are NULL.
    """
    carry = list(carry)
    lines = _spread_lines(slices, carry).filter(F.trim("_line") != "")
    parsed = lines.withColumn("_m", F.from_json("_line", "map<string,string>"))
    return parsed.select("archive", "member", *carry, "line_number", *[F.col("_m")[c].alias(c) for c in columns])


def top_level_members(slices: DataFrame) -> DataFrame:
    """Per archive and base name, the member nearest the archive root (``csv/x.csv`` over ``csv/old/x.csv``)."""
    depth = F.size(F.split("member", "/"))
    top = slices.groupBy("archive", "dataset").agg(F.min(F.struct(depth.alias("depth"), "member"))["member"].alias("member"))
    return slices.join(top, ["archive", "dataset", "member"], "left_semi")


def read_bronze_table(
    spark: SparkSession,
    bronze_root: str,
    dataset: str,
    columns: Sequence[str],
    month: str | None = None,
    upto: bool = False,
    fmt: str = "csv",
    since: str | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """A landed dataset as an all-text table with its ``ingest_date``.

    ``month`` selects one load, or every load up to it with ``upto``, and ``since`` those after that month; the
    filter is on the partition column, so other months are never listed.
    ``dataset`` is a member's whole path, such as ``csv/x.csv``, or a base name, of which each archive's top-level member
    is read. CSV returns the
    quarantined lines as well; JSON lines returns ``None`` for them.
    """
    members = read_slices(spark, bronze_root, dataset=dataset.rsplit("/", 1)[-1])
    if month is not None:
        members = members.filter((F.col("ingest_date") <= month) if upto else (F.col("ingest_date") == month))
    if since is not None:
        members = members.filter(F.col("ingest_date") > since)
    members = members.filter(F.col("member") == dataset) if "/" in dataset else top_level_members(members)
    if fmt == "csv":
        return parse_csv_members(members, columns, carry=["ingest_date"])
    if fmt == "json":
        return parse_json_members(members, columns, carry=["ingest_date"]), None
    raise ValueError(f"unsupported bronze format {fmt!r}")
