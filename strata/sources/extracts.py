"""Reading the six CRM and ERP extracts.

Extracts arrive either as typed Parquet tables (one ``<name>.parquet`` per
extract in a folder) or as comma-separated files with one header line.  Both
readers declare the schema up front; nothing is inferred.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from strata.schemas import BRONZE, EXTRACTS

COMPRESSED_ROWS = 2_000_000


def extract_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(extract_path(folder, name))


def read_extract_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract and fit it to its declared bronze schema (by name)."""
    df = read_table(spark, folder, name)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in BRONZE[name]])


def read_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_extract_parquet(spark, folder, name) for name in EXTRACTS}


def read_extract_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_errors: int = 0,
) -> DataFrame:
    """Read a CSV extract with a declared schema.

    Columns bind by position (the header line is skipped, whatever its text);
    fields split on commas with no quoting, so quotes stay as data; padding is
    kept; empty fields become NULL.  With ``max_errors == 0`` the first
    malformed line fails the read, whatever columns the caller uses.  Otherwise malformed lines are read
    permissively and the read fails only when more than ``max_errors`` occur;
    callers that need the rejected lines use ``read_extract_csv_with_rejects``.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ",")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd[ HH:mm:ss[.SSS]]")
    )
    if max_errors == 0:
        # Spark parses only the columns it needs; observing all makes it need all.
        every_column = [F.count(name).alias(name) for name in schema.names]
        return reader.option("mode", "FAILFAST").csv(path).observe(f"read-{uuid.uuid4().hex}", *every_column)
    good, rejects = read_extract_csv_with_rejects(spark, path, schema)
    n_bad = rejects.count()
    if n_bad > max_errors:
        raise ValueError(f"{n_bad} malformed lines in {path}, more than the {max_errors} allowed")
    return good


def read_extract_csv_with_rejects(
    spark: SparkSession, path: str, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Read permissively; return (good rows, rejected raw lines)."""
    corrupt = "_corrupt_record"
    full = StructType(list(schema.fields) + [StructField(corrupt, StringType(), True)])
    parsed = (
        spark.read.schema(full)
        .option("header", True)
        .option("sep", ",")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd[ HH:mm:ss[.SSS]]")
        .csv(path)
    )
    # Spark refuses queries that reference only the corrupt-record column of a
    # raw CSV scan, and column pruning would hide malformed fields; the full
    # parse is persisted (memory, spilling to disk) and both parts read it.
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    good = parsed.where(F.col(corrupt).isNull()).drop(corrupt)
    rejects = parsed.where(F.col(corrupt).isNotNull()).select(F.col(corrupt).alias("line"))
    return good, rejects


def write_extract_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a table as a CSV extract the way the source systems do: header
    line, CRLF line ends, no quoting, padding kept.  Compressed files hold up to
    ``COMPRESSED_ROWS`` rows, as one task has to read such a file whole."""
    (
        df.write.mode("overwrite")
        .option("compression", compression)
        .option("maxRecordsPerFile", 0 if compression == "none" else COMPRESSED_ROWS)
        .option("header", True)
        .option("sep", ",")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("lineSep", "\r\n")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
