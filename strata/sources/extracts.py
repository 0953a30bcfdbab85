"""Raw source extracts: the six CRM and ERP tables as delivered.

Extracts arrive either as Parquet tables or as headed, comma-separated,
unquoted UTF-8 text files with CRLF line ends. Both are read with the fixed
raw layout of ``strata.schemas.RAW``; CSV fields bind by position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas

FIELD_SEPARATOR = "\u001f"  # unit separator: joins a row's fields into one text value

# CSV options of the extract format: no quoting, padding kept, CRLF lines.
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": "",
    "encoding": "UTF-8",
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": "",
    "encoding": "UTF-8",
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def read_csv_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one CSV extract (a file or a folder of files) with its fixed raw layout.

    The header line of every file is skipped; fields bind by position, so the
    header's spelling does not matter. A last line without CRLF is read too.
    """
    return spark.read.schema(schemas.struct(schemas.RAW[table])).options(**CSV_READ_OPTIONS).csv(path)


# A compressed file is read by one task, so it holds no more rows than this.
ROWS_PER_COMPRESSED_FILE = 1_000_000


def write_csv_extract(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write rows in the extract format: header, CRLF, unquoted, padding kept.

    Each output task writes its own headed part files; nothing is funnelled
    through a single task. Values holding a comma, CR or LF cannot be written
    unquoted and must be left out by the caller. ``compressed`` files are
    gzipped; they are read like plain ones.
    """
    writer = df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    if compressed:
        writer = writer.option("compression", "gzip").option("maxRecordsPerFile", ROWS_PER_COMPRESSED_FILE)
    writer.csv(path)


def writable_unquoted(df: DataFrame) -> DataFrame:
    """Rows whose text fields hold no comma, CR or LF (safe for unquoted CSV)."""
    cond = None
    for f in df.schema.fields:
        text = F.coalesce(F.col(f.name).cast("string"), F.lit(""))
        ok = ~text.rlike("[,\r\n]")
        cond = ok if cond is None else cond & ok
    return df if cond is None else df.filter(cond)


def row_text(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, row_text): each row's fields as text in column order, NULL and
    empty both as empty, joined with U+001F."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.concat_ws(FIELD_SEPARATOR, *parts).alias("row_text"),
    )


def _contents(spark: SparkSession, paths: list[str]) -> str:
    """A summary of the files under some paths by name, length and time; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    facts = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(tuple(files.agg(F.count("*"), F.sum(facts)).first()))


@dataclass(frozen=True)
class Sources:
    """Where the six raw extracts come from, and an identity for freshness checks."""

    loaders: dict[str, Callable[[], DataFrame]] = field(hash=False, compare=False)
    identity: str = ""

    def read(self, table: str) -> DataFrame:
        return self.loaders[table]()

    @staticmethod
    def parquet_dir(spark: SparkSession, folder: str, tables: Iterable[str] = schemas.RAW_TABLES) -> Sources:
        """Extracts stored as ``<folder>/<table>.parquet``."""
        folder = folder.rstrip("/")
        names = list(tables)

        def loader(name: str) -> Callable[[], DataFrame]:
            return lambda: spark.read.parquet(f"{folder}/{name}.parquet").select(
                *schemas.column_names(schemas.RAW[name])
            )

        paths = [f"{folder}/{name}.parquet" for name in names]
        ident = hashlib.sha1(f"parquet:{folder}:{','.join(names)}:{_contents(spark, paths)}".encode()).hexdigest()
        return Sources({n: loader(n) for n in names}, ident)

    @staticmethod
    def csv_dir(spark: SparkSession, folder: str) -> Sources:
        """Extracts stored as ``<folder>/<table>.csv``."""
        return Sources.csv_files(spark, {name: f"{folder.rstrip('/')}/{name}.csv" for name in schemas.RAW_TABLES})

    @staticmethod
    def csv_files(spark: SparkSession, paths: dict[str, str]) -> Sources:
        """Extracts as CSV files, one path (file or folder) per raw table."""

        def loader(name: str, path: str) -> Callable[[], DataFrame]:
            return lambda: read_csv_extract(spark, path, name)

        ident = hashlib.sha1(
            ("csv:" + ";".join(f"{k}={v}" for k, v in sorted(paths.items())) + _contents(spark, list(paths.values()))).encode()
        ).hexdigest()
        return Sources({n: loader(n, p) for n, p in paths.items()}, ident)
