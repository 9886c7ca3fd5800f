"""Reading tables and text files, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Text files as one ``value`` row per line, kept byte for byte.

    Lines end only at a line feed, so a carriage return before it stays in the
    value (Spark's default would also split on a lone carriage return). With
    ``with_file`` the rows also carry ``file_path``, ``block_start`` (start
    byte of the split the line was read from) and ``read_order`` (increasing
    along the lines of one split), from which line numbers can be recovered
    without reading a file in one task.
    """
    df = spark.read.option("lineSep", "\n").text(path)
    if not with_file:
        return df
    from pyspark.sql import functions as F
    return df.select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("block_start"),
                     F.monotonically_increasing_id().alias("read_order"), "value")


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly arriving text files below ``path`` as a stream of ``value`` lines.

    The file source replays from its checkpoint, unlike a socket, so a
    restarted query neither loses nor repeats lines.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving below ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited lines read as a TCP client, one ``value`` row per line.

    The socket source runs on the driver and cannot replay after a failure;
    prefer :func:`stream_lines` or a message log when results must survive a
    restart.
    """
    return (spark.readStream.format("socket").option("host", host)
            .option("port", str(port)).load())
