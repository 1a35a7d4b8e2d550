"""Review and catalogue sources: working extracts, samples and validation.

The raw review table is large; the benchmark reads only user, book, rating and
text, so the extracts project those columns at the scan. The prefix extract
keeps the stored row order without a global sort: Parquet's hidden
_metadata.row_index gives each row's position within its file, and a small
per-file count table turns that into a global position.
"""

from __future__ import annotations

import math
import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldrank.config import SEED
from coldrank.session import reliable_checkpoint
from coldrank.sources.store import exists, load, materialize
from coldrank.sources.tables import check_schema, read_parquet, read_table, table_path, SCHEMAS

REVIEW_SOURCE_COLUMNS = ("user_id", "parent_asin", "rating", "text")
META_SOURCE_COLUMNS = ("title", "parent_asin", "subtitle", "description", "author")

# Validation reasons, in the order rules are checked; a row carries the first that fails.
REASON_NULL_RATING = "null_rating"
REASON_RATING_RANGE = "rating_range"
REASON_BAD_ITEM_ID = "bad_item_id"
ITEM_ID_PATTERN = r"\A[0-9A-Z]{10}\z"


def read_reviews(spark: SparkSession, data_dir: str, columns=("user_id", "parent_asin", "rating")) -> DataFrame:
    """The review table with only the given columns read."""
    return read_table(spark, data_dir, "book_reviews", list(columns))


def read_meta(spark: SparkSession, data_dir: str, columns=META_SOURCE_COLUMNS) -> DataFrame:
    """The catalogue table with only the given columns read."""
    return read_table(spark, data_dir, "book_meta", list(columns))


def prefix_files(table: DataFrame, fraction: float) -> tuple[list[tuple[str, int]], int]:
    """The files that hold the first floor(fraction x n) rows, each with the rows before it, and that number of rows.

    Row counts come from the files' footers, so no column is read. The driver sees one row for each file of the prefix.
    """
    per_file = table.select(F.col("_metadata.file_path").alias("file")).groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    per_file = reliable_checkpoint(per_file)
    total = per_file.agg(F.sum("rows")).first()[0] or 0
    wanted = math.floor(total * fraction)
    before = F.coalesce(F.sum("rows").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = per_file.select("file", before.alias("before")).filter(F.col("before") < wanted)
    return [(r.file, r.before) for r in first.orderBy("before").collect()], wanted


def review_source_extract(spark: SparkSession, data_dir: str, out_path: str, fraction: float = 0.10,
                          force: bool = False) -> DataFrame:
    """First floor(fraction x n) review rows in stored order, four columns, written once.

    Files are taken in name order, rows in file order; files after the last wanted row are not read. The output is
    sorted by that position (a range-partitioned distributed sort) so it keeps the order.
    """
    if not force and exists(spark, out_path):
        return load(spark, out_path)
    path = table_path(data_dir, "book_reviews")
    raw = read_parquet(spark, path)
    check_schema(raw, SCHEMAS["book_reviews"], path, list(REVIEW_SOURCE_COLUMNS))
    files, wanted = prefix_files(raw, fraction)
    if not files:
        return materialize(raw.select(*REVIEW_SOURCE_COLUMNS).limit(0), out_path, force=True)
    starts = F.broadcast(spark.createDataFrame(files, "_file string, _before long"))
    # file names in metadata are encoded as in a URI
    rows = spark.read.schema(raw.schema).parquet(*[unquote(name) for name, _ in files]).select(
        *REVIEW_SOURCE_COLUMNS, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"),
    )
    prefix = rows.join(starts, "_file").withColumn("_pos", F.col("_before") + F.col("_row")).filter(F.col("_pos") < wanted)
    return materialize(prefix.orderBy("_pos").select(*REVIEW_SOURCE_COLUMNS), out_path, force=True)


def hash_sample_mask(columns, fraction: float, seed: int = SEED):
    """True for rows kept by a sample that depends only on the row's values and the seed.

    xxhash64 of the seed and the values gives a uniform number in [0, 1e6);
    a row is kept when it is below fraction x 1e6, so identical rows share the
    choice and a larger fraction keeps a superset.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]), F.lit(1_000_000))
    return bucket < F.lit(int(round(fraction * 1_000_000)))


def review_source_sample(spark: SparkSession, data_dir: str, fraction: float = 0.10, seed: int = SEED) -> DataFrame:
    """About fraction of the review rows, chosen row by row with no global order."""
    reviews = read_reviews(spark, data_dir, REVIEW_SOURCE_COLUMNS)
    return reviews.filter(hash_sample_mask(REVIEW_SOURCE_COLUMNS, fraction, seed))


def meta_source_extract(spark: SparkSession, data_dir: str, out_path: str, force: bool = False) -> DataFrame:
    """Catalogue projected to the five text columns, every row kept, written once."""
    return materialize(read_meta(spark, data_dir), out_path, force=force)


def review_reason(rating="rating", item="parent_asin"):
    """Column with the first validation rule a review row fails, or null."""
    r, i = F.col(rating), F.col(item)
    return (
        F.when(r.isNull(), F.lit(REASON_NULL_RATING))
        .when(~r.between(1.0, 5.0) | F.isnan(r), F.lit(REASON_RATING_RANGE))
        .when(~F.coalesce(i.rlike(ITEM_ID_PATTERN), F.lit(False)), F.lit(REASON_BAD_ITEM_ID))
    )


def tag_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows with a reason column (null for good rows)."""
    return reviews.withColumn("reason", review_reason())


def review_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bad review rows with their reason; good rows go to a clean table.

    With out_dir, good rows go unchanged to the table `clean` in that folder, and bad
    ones with their reason to `quarantine`, which is read back.
    """
    raw = read_table(spark, data_dir, "book_reviews")
    tagged = tag_reviews(raw)
    if out_dir is None:
        return tagged.filter(F.col("reason").isNotNull()).select("user_id", "parent_asin", "rating", "reason")
    tagged.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(posixpath.join(out_dir, "clean"))
    bad = tagged.filter(F.col("reason").isNotNull())
    bad.write.mode("overwrite").parquet(posixpath.join(out_dir, "quarantine"))
    quarantine = spark.read.schema(bad.schema).parquet(posixpath.join(out_dir, "quarantine"))
    return quarantine.select("user_id", "parent_asin", "rating", "reason")


# SQL forms over the raw tables.
REVIEW_VALIDATION_SQL = """
SELECT * FROM (
  SELECT user_id, parent_asin, rating,
         CASE WHEN rating IS NULL THEN 'null_rating'
              WHEN NOT (rating BETWEEN 1 AND 5) OR NOT isfinite(rating) THEN 'rating_range'
              WHEN parent_asin IS NULL OR NOT regexp_full_match(parent_asin, '[0-9A-Z]{10}') THEN 'bad_item_id'
         END AS reason
  FROM book_reviews) t
WHERE reason IS NOT NULL
"""

META_SOURCE_EXTRACT_SQL = "SELECT title, parent_asin, subtitle, description, author FROM book_meta"
