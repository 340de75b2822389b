"""CSV readers: dialects, globbed folders, drifting headers and headerless files.

Values are always read as text (no type inference), leading and trailing
blanks are kept, and a record with the wrong number of fields fails the read
instead of being padded or cut. Quoted values may hold line breaks, so a file is
read by one task and many files in parallel. The file name of every row comes from the
file source's ``_metadata`` column, so it costs nothing to carry.
"""

from __future__ import annotations

import csv as pycsv
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from harmonia.functions.files import decoded_name
from harmonia.sinks import fs


@dataclass(frozen=True)
class CsvDialect:
    """How a CSV file is written: separator, quote, escape and optional line separator."""

    sep: str = ","
    quote: str = '"'
    escape: str = "\\"
    line_sep: str | None = None
    encoding: str = "UTF-8"
    multi_line: bool = True
    extra: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        for name in ("sep", "quote", "escape"):
            value = getattr(self, name)
            if len(value) != 1:
                raise ValueError(f"{name} must be one character, got {value!r}")

    def read_options(self) -> dict[str, str]:
        opts = {"sep": self.sep, "quote": self.quote, "escape": self.escape,
                "encoding": self.encoding, "multiLine": str(self.multi_line).lower(),
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                # Every field is parsed even if few are read, so that a record with the wrong number fails.
                "mode": "FAILFAST", "columnPruning": "false"}
        if self.line_sep is not None:
            opts["lineSep"] = self.line_sep
        opts.update(self.extra)
        return opts

    def write_options(self, quote_all: bool = True) -> dict[str, str]:
        opts = {"sep": self.sep, "quote": self.quote, "escape": self.escape,
                "encoding": self.encoding, "header": "true", "quoteAll": str(quote_all).lower(),
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        if self.line_sep is not None:
            opts["lineSep"] = self.line_sep
        return opts


# Source extracts: backslash escapes a quote inside a quoted value.
SOURCE_DIALECT = CsvDialect()
# Landed raw files: every field quoted, a quote inside a value doubled.
RAW_DIALECT = CsvDialect(escape='"')


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def file_headers(spark: SparkSession, paths: list[str], dialect: CsvDialect) -> list[list[str]]:
    """The column names in each file's header."""
    doubled = dialect.escape == dialect.quote
    escaped = re.compile(re.escape(dialect.escape) + "." if not doubled else "(?!)", re.DOTALL)
    closed = lambda text: escaped.sub("", text).count(dialect.quote) % 2 == 0
    return [next(pycsv.reader([text.removeprefix("\ufeff")], delimiter=dialect.sep, quotechar=dialect.quote,
                              escapechar=None if doubled else dialect.escape, doublequote=doubled))
            for text in fs.first_lines(spark, paths, closed, dialect.encoding)]


def landed_file_name(path_column: str = "_metadata.file_path"):
    """The landed file a row came from: the file's name, or, for a part file inside a
    folder named like a file (as other Spark jobs deliver them), that folder's name."""
    path = F.col(path_column)
    folder = F.regexp_extract(path, r"/([^/]+\.[A-Za-z0-9]+)/part-[^/]*$", 1)
    return decoded_name(F.when(folder != "", folder).otherwise(F.regexp_extract(path, r"([^/]+)$", 1)))


def csv_scan(spark: SparkSession, paths: list[str] | str, columns: list[str],
             dialect: CsvDialect = SOURCE_DIALECT, header: bool = True,
             file_column: str | None = "source_file") -> DataFrame:
    """Read CSV files whose header lists exactly ``columns``, in order, as text.

    A header naming other columns fails the read (values never shift between
    columns), as does a record with the wrong number of fields (under a
    projection too, with the session settings of ``harmonia.session``).
    """
    reader = (spark.read.options(**dialect.read_options()).schema(text_schema(columns))
              .option("header", str(header).lower()).option("enforceSchema", "false"))
    with fs.listed_together(spark):
        df = reader.csv(paths)
    if file_column:
        df = df.select(landed_file_name().alias(file_column), *columns)
    return df


def matching_files(spark: SparkSession, root: str, glob: str, recursive: bool = True) -> list[str]:
    """Files under ``root`` whose names match ``glob``, searching sub-folders when recursive.

    Part files inside a folder whose name matches are included.
    """
    return [p for p, _ in fs.list_landed_files(spark, root, glob, recursive)]


def csv_glob_scan(spark: SparkSession, root: str, glob: str, dialect: CsvDialect = SOURCE_DIALECT,
                  columns: list[str] | None = None,
                  file_column: str | None = "source_file") -> DataFrame:
    """Read every file under ``root`` (recursively) whose name matches ``glob``.

    Without ``columns`` the first file's header decides them; every other file
    must have the same header or the read fails. No matching file is an error.
    """
    files = matching_files(spark, root, glob)
    if not files:
        raise FileNotFoundError(f"no file matches {glob!r} under {root}")
    cols = columns or file_headers(spark, files[:1], dialect)[0]
    return csv_scan(spark, files, cols, dialect, file_column=file_column)


def csv_drift_scan(spark: SparkSession, files: list[str], declared: list[str],
                   dialect: CsvDialect = SOURCE_DIALECT,
                   file_column: str | None = "source_file") -> DataFrame:
    """Read files whose headers differ in order and extent as one table aligned by name.

    Files are grouped by their header (one line per file is read first);
    each group is one strict scan, and the groups are unioned by name. Output:
    the file name, the declared columns, then further header columns in order of
    first appearance; a column a file lacks is NULL for its rows.
    """
    if not files:
        raise FileNotFoundError("no input files to read")
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in zip(files, file_headers(spark, files, dialect), strict=True):
        groups.setdefault(tuple(header), []).append(path)
    extras: list[str] = []
    for header in groups:
        for c in header:
            if c not in declared and c not in extras:
                extras.append(c)
    frames = [csv_scan(spark, paths, list(header), dialect, file_column=file_column)
              for header, paths in groups.items()]
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    out_cols = ([file_column] if file_column else []) + declared + extras
    return merged.select(*[F.col(c) if c in merged.columns else F.lit(None).cast("string").alias(c)
                           for c in out_cols])


def headerless_csv_scan(spark: SparkSession, paths: list[str] | str, width: int,
                        dialect: CsvDialect = SOURCE_DIALECT, prefix: str = "Prop_") -> DataFrame:
    """Read CSV files without a header, naming columns ``Prop_0``, ``Prop_1``, ... by position.

    Every line must hold ``width`` fields; another count fails the read.
    """
    names = [f"{prefix}{i}" for i in range(width)]
    return (spark.read.options(**dialect.read_options()).schema(text_schema(names))
            .option("header", "false").csv(paths))
