"""Catalogue operators: reviewed books, clean item text, the items table, heading profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldrank.config import BOILERPLATE_PHRASES, MAX_DESCRIPTION_CHARS
from coldrank.functions.text import item_text, joined_paragraphs
from coldrank.operators.split import ACTIVE_USER_SPLIT_SQL
from coldrank.operators.vocab import PREPARED_CTES

META_COLUMNS = ("title", "parent_asin", "subtitle", "description", "author")


def meta_seen_items(meta: DataFrame, split_rows: DataFrame) -> DataFrame:
    """Catalogue rows of books that occur in the split rows (left semi join: one row per catalogue row)."""
    seen = split_rows.select("parent_asin").distinct()
    return meta.join(seen, "parent_asin", "left_semi").select(*META_COLUMNS)


def item_text_clean(seen_meta: DataFrame, phrases=BOILERPLATE_PHRASES,
                    max_chars: int = MAX_DESCRIPTION_CHARS) -> DataFrame:
    """(parent_asin, text): title plus cleaned description, empty texts dropped."""
    out = seen_meta.select("parent_asin", item_text("title", "description", phrases, max_chars).alias("text"))
    return out.filter(F.col("text") != "")


def item_table(clean: DataFrame, items: DataFrame) -> DataFrame:
    """(parent_asin, text, item_idx): clean texts of indexed books."""
    return clean.join(items, "parent_asin").select("parent_asin", "text", F.col("item_idx").cast("int"))


def boilerplate_coverage(meta: DataFrame, phrases=BOILERPLATE_PHRASES) -> DataFrame:
    """Per heading: catalogue rows whose lower-cased description contains it, and described rows.

    One scan and one global aggregate with a counter per phrase; the counters
    are then turned into rows with stack.
    """
    text = F.lower(joined_paragraphs("description"))
    described = F.col("description").isNotNull() & (F.size("description") >= 1)
    counters = [F.sum(F.when(text.contains(p.lower()), 1).otherwise(0)).cast("long").alias(f"_p{i}")
                for i, p in enumerate(phrases)]
    totals = meta.agg(*counters, F.sum(F.when(described, 1).otherwise(0)).cast("long").alias("n_described"))
    pairs = ", ".join(f"'{p}', _p{i}" for i, p in enumerate(phrases))
    stacked = totals.select(F.expr(f"stack({len(phrases)}, {pairs}) as (phrase, n_books)"), "n_described")
    return stacked.select(
        "phrase", F.coalesce("n_books", F.lit(0)).cast("long").alias("n_books"), F.coalesce("n_described", F.lit(0)).cast("long").alias("n_described"))


# SQL forms over the raw tables.
BOILERPLATE_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{p}' AS phrase,
       count(*) FILTER (WHERE contains(lower(coalesce(array_to_string(description, ' '), '')), lower('{p}'))) AS n_books,
       count(*) FILTER (WHERE description IS NOT NULL AND len(description) >= 1) AS n_described
FROM book_meta"""
    for p in BOILERPLATE_PHRASES
)

META_SEEN_ITEMS_SQL = f"""
SELECT title, parent_asin, subtitle, description, author FROM book_meta
WHERE parent_asin IN (SELECT parent_asin FROM ({ACTIVE_USER_SPLIT_SQL}) s)
"""


def _remove_phrases_sql(expr: str) -> str:
    for p in BOILERPLATE_PHRASES:
        expr = f"regexp_replace({expr}, '\\b{p}\\b', '', 'g')"
    return expr


_D1 = "trim(regexp_replace(regexp_replace(coalesce(array_to_string(description, ' '), ''), '[\u00a0\r\n\t]+', ' ', 'g'), '\\s+', ' ', 'g'))"
_D2 = f"substring(trim(regexp_replace({_remove_phrases_sql('d1')}, '\\s+', ' ', 'g')), 1, {MAX_DESCRIPTION_CHARS})"

ITEM_TEXT_CLEAN_SQL = f"""
WITH seen AS ({META_SEEN_ITEMS_SQL}),
c1 AS (SELECT parent_asin, title, {_D1} AS d1 FROM seen),
c2 AS (SELECT parent_asin, trim(coalesce(title, '') || ' ' || {_D2}) AS text FROM c1)
SELECT parent_asin, text FROM c2 WHERE text <> ''
"""

ITEM_TABLE_SQL = f"""
WITH clean AS ({ITEM_TEXT_CLEAN_SQL}), {PREPARED_CTES}
SELECT c.parent_asin, c.text, i.item_idx FROM clean c JOIN items i USING (parent_asin)
"""
