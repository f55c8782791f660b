"""Headered CSV files that give back what was written to them.

Booleans are written as ``t`` and ``f`` and a null as an empty field.  Text with commas, quotes or line breaks, and
empty text, stands in quotes, with quotes inside doubled; spaces around text stay.
"""

from __future__ import annotations

import shutil
import uuid
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

TRUE_FALSE = ("t", "f")
FORMAT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
          "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# What the reader calls a field with nothing in it, not even quotes; must differ from all text, the empty one included.
NOTHING = "\x00\x01"


def write_csv(df: DataFrame, path: str, order: list, compression: str = "none") -> None:
    """Rows in the given order as one CSV file in the folder ``path``.

    In a folder that all machines mount (``file:``), many tasks sort and write pieces, which many tasks then put into the
    file.  In other stores only one task can write a file, so there it takes all rows.  A gzip file has a member for each
    piece, which readers of gzip take as one text.
    """
    text = [F.when(F.col(f.name), F.lit("t")).when(~F.col(f.name), F.lit("f")).alias(f.name) if isinstance(f.dataType, BooleanType) else F.col(f.name)
            for f in df.schema.fields]
    rows = df.orderBy(*order).select(*text)

    def write(part: DataFrame, folder: str, header: bool) -> None:
        (part.write.mode("errorifexists").options(**FORMAT | {"header": header})
         .option("nullValue", "").option("emptyValue", '""').option("compression", compression).csv(folder))

    mounted = mounted_path(df.sparkSession, path)
    if mounted is None:
        return write(rows.coalesce(1), path, header=True)
    if mounted.exists():
        raise FileExistsError(f"{path} exists")
    pieces = f".pieces-{uuid.uuid4().hex}"
    write(df.sparkSession.createDataFrame([], rows.schema).coalesce(1), f"{path}{pieces}/header", header=True)
    write(rows, f"{path}{pieces}/rows", header=False)
    made = mounted.with_name(mounted.name + pieces)
    join_files(df.sparkSession, [file for part in ("header", "rows") for file in sorted((made / part).glob("part-*"))], made / "joined")
    (made / "joined").rename(mounted)
    shutil.rmtree(made)


def mounted_path(spark: SparkSession, path: str) -> Path | None:
    """The path as the machines' own file systems know it; None in a store that only Spark reaches."""
    sc = spark.sparkContext
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    store = found.getFileSystem(sc._jsc.hadoopConfiguration())
    return Path(store.makeQualified(found).toUri().getPath()) if store.getUri().getScheme() == "file" else None


def join_files(spark: SparkSession, files: list[Path], folder: Path) -> None:
    """One file in a new folder, named as the first of the given ones and holding them all in order.

    A task for each file copies it to its own place, so no task and not the driver reads the whole."""
    folder.mkdir()
    whole = str(folder / files[0].name)
    open(whole, "xb").close()
    starts = accumulate((file.stat().st_size for file in files), initial=0)

    def put(piece: tuple[str, int]) -> None:
        with open(piece[0], "rb") as source, open(whole, "r+b") as target:
            target.seek(piece[1])
            shutil.copyfileobj(source, target)

    spark.sparkContext.parallelize([(str(file), start) for file, start in zip(files, starts)], len(files)).foreach(put)
    (folder / "_SUCCESS").touch()


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None, empty_text: bool = True, multi_line: bool = True) -> DataFrame:
    """Rows of a headered UTF-8 CSV file; an empty field is null.

    With a schema every column gets its type back, and a field that doesn't fit fails the job.  Without one, columns are
    text, but for those that hold only t and f.  ``empty_text=False`` reads quoted empty text as null too.
    ``multi_line=False`` is for files whose text has no line breaks: many tasks then share one file."""
    reader = spark.read.options(**FORMAT).option("multiLine", multi_line).option("mode", "FAILFAST").option("nullValue", NOTHING)
    if schema is None:
        df = repair_booleans(reader.csv(path))
    else:
        as_text = StructType([StructField(f.name, StringType() if isinstance(f.dataType, BooleanType) else f.dataType) for f in schema.fields])
        df = reader.schema(as_text).csv(path)
        df = df.select(*(F.col(f.name).cast("boolean").alias(f.name) if isinstance(f.dataType, BooleanType) else F.col(f.name) for f in schema.fields))
    if empty_text:
        return df
    return df.select(*(F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields))


def repair_booleans(df: DataFrame) -> DataFrame:
    """Cast every text column whose non-null values are a non-empty subset of t, f to boolean."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text:
        return df
    checks = df.agg(*[(F.bool_and(F.col(c).isNull() | F.col(c).isin(*TRUE_FALSE))
                       & (F.count(c) > 0)).alias(c) for c in text]).first().asDict()
    flagged = {c for c, ok in checks.items() if ok}
    return df.select(*[(F.col(c).cast("boolean") if c in flagged else F.col(c)).alias(c) for c in df.columns])
