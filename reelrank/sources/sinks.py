"""Writers and run folders.

Jobs write under a run folder that they create themselves: the shared folder
the session names in ``spark.checkpoint.dir`` (or one given by the caller),
plus a job name and a fresh run id. Writers refuse a path that already holds
output unless the caller asks for it to be replaced (``overwrite=True``), so
nothing the current run did not make is removed by default.
"""

from __future__ import annotations

import datetime as _dt
import gc
import os
import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on the
    context). In local mode with neither set, a fresh local folder is set as
    the checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir
    found = sc.getCheckpointDir()
    if found:
        return found
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="reelrank-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
    )


def run_id() -> str:
    """A sortable, unique id for one run: UTC time plus a random suffix."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """Path of a run folder that does not exist yet (Spark creates it on write)."""
    root = base or shared_dir(spark)
    return os.path.join(root, "reelrank-runs", job, run_id())


def write_mode(overwrite: bool) -> str:
    """Spark save mode: replace existing output only when asked to."""
    return "overwrite" if overwrite else "errorifexists"


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, overwrite: bool = False
) -> str:
    """Write ``df`` as Parquet at ``path``; an existing path is an error unless ``overwrite``."""
    writer = df.write.mode(write_mode(overwrite))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


# While this is on, a query's shuffle files go when it ends. Nothing reads them after the table is written.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save_step(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write an intermediate table at a new ``path``, free its shuffle files, and return the written table."""
    spark = df.sparkSession
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files and cached blocks of tables and models that are no longer in use.

    Spark does so when the driver collects garbage, which a driver with free memory
    may put off until long after a job.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


# What makes a field need quotes: a quote, separator or line break inside, or white space at an edge.
_NEEDS_QUOTES = '(?U)[",\\r\\n]|^\\s|\\s$|^$'


def _csv_field(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(_NEEDS_QUOTES), quoted).otherwise(F.coalesce(value, F.lit("")))


def write_csv(df: DataFrame, path: str, single_file: bool = False, overwrite: bool = False) -> str:
    """Write ``df`` as UTF-8 CSV with a header at ``path`` (existing output only replaced on ``overwrite``).

    Fields holding the quote character, the separator, a line break or edge
    white space are quoted with inner quotes doubled, so a reader using the
    same convention gets every string back unchanged. Empty strings are
    written as ``""`` and nulls as nothing, so the two stay apart. Spark's own
    CSV writer leaves edge white space bare, so the lines are put together here
    and written as text: the files are named ``part-*.txt``.
    ``single_file`` gathers the output into one file; it is off by default
    because it funnels all rows through one task. Every file with rows has the
    header; without any row, one file holds it alone.
    """
    names = ",".join('"' + c.replace('"', '""') + '"' if re.search('[",\\r\\n]|^\\s|\\s$', c) else c for c in df.columns)

    out = df.coalesce(1) if single_file else df
    line = F.concat_ws(",", *[_csv_field(F.col(f"`{c}`").cast("string")) for c in df.columns])
    # The lower 33 bits of this id number a partition's rows from 0.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = out.select(F.when(first, F.concat(F.lit(names + "\n"), line)).otherwise(line).alias("value"))
    lines.write.mode(write_mode(overwrite)).text(path)
    spark = df.sparkSession
    if spark.read.text(path).isEmpty():
        spark.createDataFrame([(names,)], "value string").coalesce(1).write.mode("append").text(path)
    return path


# Spark's CSV reader turns a quoted empty field into the null marker. It is
# read as this marker instead and mapped back to an empty string.
_EMPTY_MARKER = "\u0000<empty>\u0000"


def read_csv(spark: SparkSession, path: str, schema: str, multi_line: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with a declared schema.

    A quoted empty field comes back as an empty string and an unquoted empty
    field as null, so both survive the round trip. ``multi_line`` allows line
    breaks inside fields, at the price of one task per file.
    """
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", _EMPTY_MARKER)
        .option("nullValue", "")
        .csv(path)
    )
    fixed = [
        F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*fixed)


def write_json(df: DataFrame, path: str, overwrite: bool = False) -> str:
    """Write ``df`` as JSON lines at ``path`` (existing output only replaced on ``overwrite``)."""
    df.write.mode(write_mode(overwrite)).json(path)
    return path
