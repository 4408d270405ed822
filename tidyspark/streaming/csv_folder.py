"""Loading a folder of delivered CSV files, each file once.

The folder is read as a stream of text lines that ends when all files are
read; the stream's progress remembers the loaded files, so a later run reads
only new ones.  Each batch writes its good records and its rejected lines into
folders named after the batch and overwrites them when it is repeated after a
stop, so no row is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidyspark.sources.csv_lines import classify_lines, parsed_fields

# scheme and host of a path, which Spark may write in several ways
LOCATION = r"\A[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?"


def path_within(folder: str, file_path: Column) -> Column:
    """The part of a file's address below ``folder``, as plain text."""
    plain = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    below = F.regexp_replace(F.lit(folder.rstrip("/")), LOCATION, "")
    return F.substring(F.regexp_replace(plain, LOCATION, ""), F.length(below) + 2, F.length(plain))


def load_csv_folder(
    spark: SparkSession, folder: str, schema: StructType, root: str, files_per_batch: int = 1000
) -> tuple[DataFrame, DataFrame]:
    """Load the files not loaded yet; returns (all good records, all rejected lines) so far.

    ``folder`` is an absolute path or address; files may lie in subfolders.
    Lines end at a line feed only.  Both results carry ``file_name``, the path
    within the folder; rejected lines also have their text and the reason.
    Progress and results are kept under ``root``.
    """
    root = root.rstrip("/")
    lines = (
        spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch).text(folder)
        .select(path_within(folder, F.col("_metadata.file_path")).alias("file_name"), F.col("value").alias("line"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch, schema)
        good = classified.where(F.col("_kind") == "good").select("file_name", *parsed_fields(classified, schema))
        bad = classified.where(F.col("_kind") == "bad").select("file_name", "line", F.col("_reason").alias("reason"))
        bad.write.mode("overwrite").parquet(f"{root}/rejected/batch_id={batch_id}")
        good.write.mode("overwrite").parquet(f"{root}/loaded/batch_id={batch_id}")

    query = lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint") \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    name = StructField("file_name", StringType())
    loaded = StructType([name, *schema.fields])
    rejected = StructType([name, StructField("line", StringType()), StructField("reason", StringType())])
    return (spark.read.schema(loaded).parquet(f"{root}/loaded").select(*loaded.names),
            spark.read.schema(rejected).parquet(f"{root}/rejected").select(*rejected.names))
