"""Sources: schema checks, extracts, the reproducible sample, validation and the write-once store."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from coldrank.operators import catalogue
from coldrank.operators.split import active_user_split
from coldrank.sources import reviews as R
from coldrank.sources.store import materialize
from coldrank.sources.tables import MissingSourceError, SchemaMismatchError, read_table
from conftest import assert_same_rows, data_root, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_review_extract_is_stored_order_prefix(spark, folder, scratch_dir):
    d = os.path.join(data_root(), folder)
    out = os.path.join(scratch_dir, "extract")
    got = R.review_source_extract(spark, d, out)
    n = duck(d).execute("SELECT count(*) FROM book_reviews").fetchall()[0][0]
    sql = f"""SELECT user_id, parent_asin, rating, text FROM
              (SELECT *, row_number() OVER (ORDER BY filename, file_row_number) AS pos
               FROM read_parquet('{d}/book_reviews.parquet', filename=true, file_row_number=true))
              WHERE pos <= floor({n} * 0.10)"""
    assert_same_rows(got, sql, duck(d))
    # stored order is kept
    first = [tuple(r) for r in got.limit(5).collect()]
    want = duck(d).execute(f"SELECT user_id, parent_asin, rating, text FROM ({sql}) LIMIT 5").fetchall()
    assert first == [tuple(r) for r in want]
    # a second run keeps the stored table
    again = R.review_source_extract(spark, os.path.join(data_root(), "sf0.001"), out)
    assert again.count() == got.count()


def test_review_extract_reads_only_the_first_files(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "a b%20c")
    reviews = read_table(spark, sf001, "book_reviews").repartition(20).cache()
    reviews.write.parquet(os.path.join(folder, "book_reviews.parquet"))
    n = reviews.count()
    files, wanted = R.prefix_files(spark.read.parquet(os.path.join(folder, "book_reviews.parquet")), 0.12)
    assert wanted == int(n * 0.12) and len(files) == 3 and files[0][1] == 0
    assert R.review_source_extract(spark, folder, os.path.join(scratch_dir, "part"), 0.12).count() == wanted
    assert R.review_source_extract(spark, folder, os.path.join(scratch_dir, "none"), 0.0).count() == 0
    reviews.unpersist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_review_sample(spark, folder):
    d = os.path.join(data_root(), folder)
    n = read_table(spark, d, "book_reviews", ["user_id"]).count()
    a = R.review_source_sample(spark, d, 0.10)
    k = a.count()
    assert abs(k - 0.1 * n) <= 0.01 * n + 50
    b = R.review_source_sample(spark, d, 0.10).repartition(3)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    bigger = R.review_source_sample(spark, d, 0.2)
    assert a.subtract(bigger).count() == 0


def test_item_ids_with_a_line_end_are_bad(spark):
    rows = spark.createDataFrame([("B000000001",), ("B000000001\n",), ("b000000001",), (None,)], "parent_asin string").selectExpr("5D AS rating", "parent_asin")
    assert [r.reason for r in R.tag_reviews(rows).collect()] == [None] + ["bad_item_id"] * 3


@pytest.mark.parametrize("folder", FOLDERS)
def test_review_validation(spark, folder, scratch_dir):
    d = os.path.join(data_root(), folder)
    sql = """SELECT user_id, parent_asin, rating,
                    CASE WHEN rating IS NULL THEN 'null_rating'
                         WHEN NOT (rating BETWEEN 1 AND 5) OR NOT isfinite(rating) THEN 'rating_range'
                         WHEN NOT regexp_full_match(parent_asin, '[0-9A-Z]{10}') THEN 'bad_item_id' END AS reason
             FROM book_reviews"""
    bad = R.review_validation(spark, d, scratch_dir)
    assert_same_rows(bad, f"SELECT * FROM ({sql}) WHERE reason IS NOT NULL", duck(d))
    clean = spark.read.parquet(os.path.join(scratch_dir, "clean"))
    assert clean.columns == read_table(spark, d, "book_reviews").columns
    assert clean.count() + bad.count() == duck(d).execute("SELECT count(*) FROM book_reviews").fetchall()[0][0]


def test_meta_extract_and_write_once(spark, sf01, scratch_dir):
    out = os.path.join(scratch_dir, "meta")
    got = R.meta_source_extract(spark, sf01, out)
    assert got.columns == ["title", "parent_asin", "subtitle", "description", "author"]
    assert got.count() == duck(sf01).execute("SELECT count(*) FROM book_meta").fetchall()[0][0]
    kept = materialize(spark.range(3).toDF("x"), out)
    assert kept.columns == got.columns


def test_missing_source_and_wrong_type(spark, scratch_dir):
    with pytest.raises(MissingSourceError):
        read_table(spark, scratch_dir, "book_reviews")
    spark.createDataFrame([("a", 1)], "user_id string, parent_asin int").write.parquet(
        os.path.join(scratch_dir, "book_reviews.parquet"))
    with pytest.raises(SchemaMismatchError, match="parent_asin"):
        R.read_reviews(spark, scratch_dir, ["user_id", "parent_asin"])
    other = os.path.join(scratch_dir, "other")
    spark.createDataFrame([("a", "B000000001")], "user_id string, parent_asin string").write.parquet(
        os.path.join(other, "book_reviews.parquet"))
    with pytest.raises(SchemaMismatchError, match="rating"):
        R.read_reviews(spark, other)


@pytest.mark.parametrize("folder", FOLDERS)
def test_meta_seen_and_clean_text(spark, folder):
    d = os.path.join(data_root(), folder)
    split = active_user_split(R.read_reviews(spark, d))
    seen = catalogue.meta_seen_items(R.read_meta(spark, d), split)
    from coldrank.operators.split import ACTIVE_USER_SPLIT_SQL
    seen_sql = f"""SELECT m.title, m.parent_asin, m.subtitle, m.description, m.author FROM book_meta m
                   WHERE m.parent_asin IN (SELECT parent_asin FROM ({ACTIVE_USER_SPLIT_SQL}))"""
    got = sorted(map(lambda r: (r.parent_asin, r.title), seen.collect()), key=str)
    want = sorted(map(lambda r: (r[1], r[0]), duck(d).execute(seen_sql).fetchall()), key=str)
    assert got == want
    clean = catalogue.item_text_clean(seen)
    texts = {r.parent_asin for r in clean.collect()}
    assert texts <= {p for p, _ in got}
    assert clean.filter((F.col("text") == "") | (F.col("text") != F.trim("text"))).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_boilerplate_coverage(spark, folder):
    d = os.path.join(data_root(), folder)
    got = catalogue.boilerplate_coverage(R.read_meta(spark, d, ["description"]))
    phrases = ["Review", "About the Author", "From the Author", "From the Back Cover", "Product Description", "Praise for"]
    parts = [f"""SELECT '{p}' AS phrase,
                 count(*) FILTER (WHERE contains(lower(coalesce(array_to_string(description, ' '), '')), lower('{p}'))) AS n_books,
                 count(*) FILTER (WHERE description IS NOT NULL AND len(description) >= 1) AS n_described
                 FROM book_meta""" for p in phrases]
    assert_same_rows(got, " UNION ALL ".join(parts), duck(d))
