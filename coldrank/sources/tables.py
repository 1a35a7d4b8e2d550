"""Declared schemas of the input tables and a schema-checked reader.

Every job reads its inputs through read_table, which projects the declared
columns right at the scan (so Parquet reads only those columns) and stops with
a clear error when the source is missing or a column has another type.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("helpful_vote", T.LongType()),
    T.StructField("verified_purchase", T.BooleanType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

AUTHOR_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("about", T.ArrayType(T.StringType())),
])

META_SCHEMA = T.StructType([
    T.StructField("parent_asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("subtitle", T.StringType()),
    T.StructField("author", AUTHOR_TYPE),
    T.StructField("description", T.ArrayType(T.StringType())),
    T.StructField("main_category", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("rating_number", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("details", T.StringType()),
])

TEXT_VECTOR_SCHEMA = T.StructType([
    T.StructField("parent_asin", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

ITEM_FACTOR_SCHEMA = T.StructType([
    T.StructField("parent_asin", T.StringType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

DELIVERY_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])

METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("split_pct", T.IntegerType()),
    T.StructField("top_k", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("k_pct", T.IntegerType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("ndcg", T.DoubleType()),
    T.StructField("n_users", T.LongType()),
])

# Columns of the metrics CSV that the evaluation stage writes (one header line).
METRICS_CSV_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("k_pct", T.IntegerType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("ndcg", T.DoubleType()),
    T.StructField("n_users", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "book_reviews": REVIEW_SCHEMA,
    "book_meta": META_SCHEMA,
    "text_vectors": TEXT_VECTOR_SCHEMA,
    "item_factors": ITEM_FACTOR_SCHEMA,
    "eval_runs": METRICS_SCHEMA,
    "review_deliveries": DELIVERY_SCHEMA,
}


class MissingSourceError(FileNotFoundError):
    """An input table does not exist."""


class SchemaMismatchError(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def _same_type(actual: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, T.StructType) and isinstance(actual, T.StructType):
        have = {f.name: f.dataType for f in actual.fields}
        return all(f.name in have and _same_type(have[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, T.ArrayType) and isinstance(actual, T.ArrayType):
        return _same_type(actual.elementType, declared.elementType)
    return actual == declared


def check_schema(df: DataFrame, schema: T.StructType, source: str, columns=None) -> DataFrame:
    """Keep the declared columns (or the given subset) after checking their types."""
    wanted = [f for f in schema.fields if columns is None or f.name in columns]
    have = {f.name: f.dataType for f in df.schema.fields}
    for field in wanted:
        if field.name not in have:
            raise SchemaMismatchError(f"{source}: column {field.name} is missing")
        if not _same_type(have[field.name], field.dataType):
            raise SchemaMismatchError(
                f"{source}: column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    order = list(columns) if columns is not None else [f.name for f in wanted]
    return df.select(*order)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """spark.read.parquet with a MissingSourceError naming the path."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingSourceError(f"source {path} does not exist") from exc
        raise


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table in a data folder."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read a named input table from data_dir with its declared schema checked."""
    path = table_path(data_dir, name)
    return check_schema(read_parquet(spark, path), SCHEMAS[name], path, columns)


def read_metrics_csv(spark: SparkSession, path: str, run_id: int = 0, dataset: str | None = None,
                     split_pct: int | None = None, top_k: int | None = None) -> DataFrame:
    """Metric rows of a metrics CSV (file or folder with a header line), in the metrics table's schema.

    The header must name the CSV columns; a malformed value stops the read.
    The run columns the CSV does not carry come from the arguments.
    """
    reader = (spark.read.schema(METRICS_CSV_SCHEMA).option("header", True)
              .option("enforceSchema", False).option("mode", "FAILFAST"))
    try:
        rows = reader.csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingSourceError(f"metrics file {path} does not exist") from exc
        raise
    run = {"run_id": run_id, "dataset": dataset, "split_pct": split_pct, "top_k": top_k}
    return rows.select(
        *[F.lit(run[f.name]).cast(f.dataType).alias(f.name) for f in METRICS_SCHEMA.fields if f.name in run],
        *METRICS_CSV_SCHEMA.fieldNames(),
    )
