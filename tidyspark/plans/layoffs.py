"""The layoff cleaning job.

Input is the raw nine-column event table: a bag of rows with text as loaded
from the source file.  The job runs these steps, in this order, as pure
DataFrame transforms (the order matters: rows that become equal only after
trimming are not merged, a blank industry is never a donor, and a row about
to be dropped can still donate its industry):

1. deduplicate: keep one row per nine-column duplicate group
   (text case- and accent-insensitive, spaces counting, NULL equal to NULL);
2. strip U+0020 spaces from both ends of ``company``;
3. rewrite every industry starting with ``Crypto`` to ``Crypto``;
4. remove all trailing dots from ``country``;
5. parse ``date`` from ``M/d/yyyy`` text (anything else becomes NULL);
6. turn an empty industry into NULL (a single space stays);
7. fill a NULL industry from other rows of the same company;
8. drop rows with neither a head count nor a percentage;
9. convert ``percentage_laid_off`` to ``DECIMAL(5,4)``, rounding half up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tidyspark.functions.parse import parse_decimal, parse_mdy_date
from tidyspark.functions.text import CI_AI, blank_to_null, canonical_prefix, strip_spaces, strip_trailing
from tidyspark.operators.dedup import keep_first
from tidyspark.operators.fill import fill_from_peers

RAW_COLUMNS = [
    "company",
    "location",
    "industry",
    "total_laid_off",
    "percentage_laid_off",
    "date",
    "stage",
    "country",
    "funds_raised_millions",
]
TEXT_COLUMNS = ["company", "location", "industry", "percentage_laid_off", "date", "stage", "country"]
INT_COLUMNS = ["total_laid_off", "funds_raised_millions"]

RAW_SCHEMA = StructType(
    [StructField(c, IntegerType() if c in INT_COLUMNS else StringType(), True) for c in RAW_COLUMNS]
)
CLEAN_SCHEMA = StructType(
    [
        StructField(
            c,
            IntegerType()
            if c in INT_COLUMNS
            else DecimalType(5, 4)
            if c == "percentage_laid_off"
            else DateType()
            if c == "date"
            else StringType(),
            True,
        )
        for c in RAW_COLUMNS
    ]
)
# An alternative duplicate key: every column but the date, so events that
# differ only by their date collapse into one.
AS_WRITTEN_KEY = [c for c in RAW_COLUMNS if c != "date"]

# Industry spellings starting with this prefix are merged into it.
CRYPTO_PREFIX = "Crypto"


def conform_raw(df: DataFrame) -> DataFrame:
    """Select the nine raw columns in order with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw event table (Parquet), conformed to the raw schema."""
    return conform_raw(spark.read.parquet(path))


# ---------------------------------------------------------------- the steps


def standardize_text(df: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Steps 2-4: trim company, merge Crypto spellings, strip country dots."""
    return df.withColumns(
        {
            "company": strip_spaces("company"),
            "industry": canonical_prefix("industry", CRYPTO_PREFIX, collation=collation),
            "country": strip_trailing("country", "."),
        }
    )


def trim_company(df: DataFrame) -> DataFrame:
    """Step 2 alone."""
    return df.withColumn("company", strip_spaces("company"))


def parse_dates(df: DataFrame) -> DataFrame:
    """Step 5: ``date`` text to DATE."""
    return df.withColumn("date", parse_mdy_date("date"))


def blank_industry_to_null(df: DataFrame) -> DataFrame:
    """Step 6: ``''`` industry to NULL."""
    return df.withColumn("industry", blank_to_null("industry"))


def fill_industry(df: DataFrame, collation: str | None = CI_AI, spellings: DataFrame | None = None) -> DataFrame:
    """Step 7: a NULL industry takes the smallest industry of the same company."""
    return fill_from_peers(df, "industry", ["company"], collation, spellings)


def drop_measureless(df: DataFrame) -> DataFrame:
    """Step 8: drop rows where head count and percentage are both NULL."""
    return df.where(F.col("total_laid_off").isNotNull() | F.col("percentage_laid_off").isNotNull())


def parse_percentages(df: DataFrame) -> DataFrame:
    """Step 9: percentage text to ``DECIMAL(5,4)``."""
    return df.withColumn("percentage_laid_off", parse_decimal("percentage_laid_off"))


def through_step(
    raw: DataFrame, step: int, as_written: bool = False, collation: str | None = CI_AI, deduplicated: bool = False
) -> DataFrame:
    """The table after cleaning steps ``1..step`` (``step`` from 0 to 9), nine columns.

    ``deduplicated`` says that ``raw`` has been through step 1 already.
    """
    df = raw
    if step >= 1 and not deduplicated:
        keys = AS_WRITTEN_KEY if as_written else RAW_COLUMNS
        order = [parse_mdy_date("date")] if as_written else []
        df = keep_first(df, keys, order, collation)
    if step >= 2:
        df = trim_company(df)
    if step >= 3:
        df = df.withColumn("industry", canonical_prefix("industry", CRYPTO_PREFIX, collation=collation))
    if step >= 4:
        df = df.withColumn("country", strip_trailing("country", "."))
    if step >= 5:
        df = parse_dates(df)
    if step >= 6:
        df = blank_industry_to_null(df)
    if step >= 7:
        df = fill_industry(df, collation, trim_company(raw))
    if step >= 8:
        df = drop_measureless(df)
    if step >= 9:
        df = parse_percentages(df)
    return df.select(*RAW_COLUMNS)


def clean(raw: DataFrame, as_written: bool = False, collation: str | None = CI_AI, deduplicated: bool = False) -> DataFrame:
    """The whole cleaning job; output has the clean schema."""
    return through_step(conform_raw(raw), 9, as_written, collation, deduplicated).select(*RAW_COLUMNS)


def clean_stream_rows(df: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """The row-local cleaning steps (2-6 and 9) plus dropping rows without a
    measure; used on feed messages, where no other rows are at hand."""
    out = standardize_text(df, collation)
    out = parse_dates(out)
    out = blank_industry_to_null(out)
    out = drop_measureless(out)
    return parse_percentages(out)
