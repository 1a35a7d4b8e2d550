"""Item vector tables and user profiles built from them.

Item tables are aligned to the item index (zeros where a book has no vector or
factors). User profiles are grouped element-wise sums or means of the item
vectors of a user's rows; the sums are partial aggregates (Summarizer), so a
user with millions of rows sends one vector per task to the shuffle.
Normal equations are far larger than the rows they come from, so there the rows
of a user are brought together and summed in numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldrank.config import FOLD_IN_ALPHA, FOLD_IN_REG
from coldrank.operators.joins import hot_key_salts
from coldrank.operators.simulate import COLD_START_CTES
from coldrank.operators.vocab import PREPARED_CTES
from coldrank.session import reliable_checkpoint, ship_package
from coldrank.functions.vectors import (
    as_doubles,
    l2_norm,
    running_vector_sum,
    scale,
    unit,
    vector_mean,
    vector_sum,
    zeros,
)

# Outer products held at once.
GRAM_ROWS = 2048


def vector_length(df: DataFrame, col: str) -> int:
    """Length of the vectors in column col (one number computed by an aggregate)."""
    d = df.agg(F.max(F.size(col))).first()[0]
    return int(d or 0)


def item_vector_table(item_ids: DataFrame, text_vectors: DataFrame) -> DataFrame:
    """(item_idx, embedding, norm, has_vector): unit text vector per indexed book, zeros when absent."""
    d = vector_length(text_vectors, "embedding")
    vec = text_vectors.select("parent_asin", as_doubles("embedding").alias("_e"))
    joined = item_ids.join(vec, "parent_asin", "left")
    emb = F.when(F.col("_e").isNull(), zeros(d)).otherwise(unit("_e"))
    out = joined.select(F.col("item_idx").cast("int").alias("item_idx"), emb.alias("embedding"),
                        F.col("_e").isNotNull().alias("has_vector"))
    return out.select("item_idx", "embedding", l2_norm("embedding").alias("norm"), "has_vector")


def item_factor_table(item_ids: DataFrame, item_factors: DataFrame) -> DataFrame:
    """(item_idx, features): given latent factors per indexed book, zeros when absent."""
    d = vector_length(item_factors, "features")
    fac = item_factors.select("parent_asin", as_doubles("features").alias("_f"))
    joined = item_ids.join(fac, "parent_asin", "left")
    return joined.select(
        F.col("item_idx").cast("int").alias("item_idx"),
        F.coalesce(F.col("_f"), zeros(d)).alias("features"),
    )


def user_mean_profile(train: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """(user_idx, profile, n_items): mean text vector of a user's training rows with a vector."""
    with_vec = item_vectors.filter("has_vector").select("item_idx", "embedding")
    rows = train.select("user_idx", "item_idx").join(with_vec, "item_idx")
    return rows.groupBy("user_idx").agg(
        vector_mean("embedding").alias("profile"), F.count(F.lit(1)).alias("n_items")
    ).select(F.col("user_idx").cast("int"), "profile", "n_items")


def sums_by_level(rows: DataFrame, keys: list[str], vectors: dict[str, Column], levels=None) -> DataFrame:
    """keys + vectors: each vector summed by keys.

    With levels, rows hold seeds at the first level at which they are one (k_pct, see simulate.new_seeds), and
    sums run on: a level also has the seeds of all levels below. Each row is summed once, and what is carried on
    is one sum for each user and level.
    """
    summed = rows.groupBy(*keys).agg(*[vector_sum(v).alias(name) for name, v in vectors.items()])
    return summed if levels is None else _carried_on(summed, keys, list(vectors), levels)


def _carried_on(summed: DataFrame, keys: list[str], vectors: list[str], levels) -> DataFrame:
    """Sums of the seeds that are new at a level, run on over all levels (see sums_by_level)."""
    up_to = Window.partitionBy(*[k for k in keys if k != "k_pct"]).orderBy("k_pct")
    running = up_to.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = summed.select(
        *keys, F.lead("k_pct").over(up_to).alias("_next"), *[running_vector_sum(name, running).alias(name) for name in vectors]
    )
    all_levels = F.array(*[F.lit(int(k)) for k in levels])
    held = F.filter(all_levels, lambda k: (k >= F.col("k_pct")) & (F.col("_next").isNull() | (k < F.col("_next"))))
    return summed.withColumn("k_pct", F.explode(held)).drop("_next")


def weighted_seed_profile(seed_rows: DataFrame, item_vectors: DataFrame, levels=None) -> DataFrame:
    """(k_pct, user_idx, profile): unit-length rating-weighted sum of seed vectors (null rating weighs 0).

    levels: see sums_by_level.
    """
    rows = seed_rows.select("k_pct", "user_idx", "item_idx", "rating").join(
        item_vectors.select("item_idx", "embedding"), "item_idx"
    )
    weighted = scale("embedding", F.coalesce(F.col("rating"), F.lit(0.0)))
    summed = sums_by_level(rows, ["k_pct", "user_idx"], {"_s": weighted}, levels)
    return summed.select("k_pct", "user_idx", unit("_s").alias("profile"))


def user_mean_factor(train: DataFrame, factors: DataFrame) -> DataFrame:
    """(user_idx, mean_factor): mean item factor over all of a user's training rows."""
    rows = train.select("user_idx", "item_idx").join(factors.select("item_idx", "features"), "item_idx")
    return rows.groupBy("user_idx").agg(vector_mean("features").alias("mean_factor")).select(
        F.col("user_idx").cast("int"), "mean_factor"
    )


def mean_seed_factor(seed_rows: DataFrame, factors: DataFrame, levels=None) -> DataFrame:
    """(k_pct, user_idx, mean_factor): mean item factor over a user's seed rows at a level (levels: see sums_by_level)."""
    rows = seed_rows.select("k_pct", "user_idx", "item_idx").join(factors.select("item_idx", "features"), "item_idx")
    sums = {"_s": F.col("features"), "_n": F.array(F.lit(1.0))}
    summed = sums_by_level(rows, ["k_pct", "user_idx"], sums, levels)
    return summed.select("k_pct", "user_idx", F.transform("_s", lambda x: x / F.get("_n", F.lit(0))).alias("mean_factor"))


def _gram_batches(keys: list[str]):
    """Sums c y y^T and c y for each run of equal keys, which may go on in the next batch."""

    def made(ids, grams, sides, schema) -> pa.RecordBatch:
        columns = [pa.array(ids[:, i], schema.field(key).type) for i, key in enumerate(keys)]
        for values in (grams, sides):
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel())))
        return pa.RecordBatch.from_arrays(columns, [*keys, "_g", "rhs"])

    def run(batches):
        last = None
        for whole in batches:
            for start in range(0, whole.num_rows, GRAM_ROWS):
                batch = whole.slice(start, GRAM_ROWS)
                ids = np.column_stack([batch.column(key).to_numpy() for key in keys])
                y = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
                weighted = y * batch.column("_c").to_numpy()[:, None]
                first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]).any(axis=1)))
                grams = np.add.reduceat((weighted[:, :, None] * y[:, None, :]).reshape(len(ids), -1), first)
                sides, ids = np.add.reduceat(weighted, first), ids[first]
                if last is not None and (last[0] == ids[:1]).all():
                    grams[0] += last[1][0]
                    sides[0] += last[2][0]
                elif last is not None:
                    yield made(*last, whole.schema)
                if len(ids) > 1:
                    yield made(ids[:-1], grams[:-1], sides[:-1], whole.schema)
                last = ids[-1:], grams[-1:], sides[-1:]
                schema = whole.schema
        if last is not None:
            yield made(*last, schema)

    return run


def _grams(rows: DataFrame, keys: list[str]) -> DataFrame:
    """keys + (_g, rhs): sums of _c y y^T and _c y of the rows (keys, item_idx, _c, features = y).

    A user's rows are brought together first, as they take far less room than their outer products. Those of a user with
    very many are spread over several tasks.
    """
    ship_package(rows.sparkSession)

    def summed(rows: DataFrame, by: list[str]) -> DataFrame:
        schema = T.StructType([rows.schema[k] for k in by] + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("_g", "rhs")])
        together = rows.select(*by, "_c", as_doubles("features").alias("features")).repartition(*by).sortWithinPartitions(*by)
        return together.mapInArrow(_gram_batches(by), schema)

    hot = reliable_checkpoint(hot_key_salts(rows.select(*keys), keys))
    if hot.isEmpty():
        return summed(rows, keys)
    salt = F.coalesce(F.pmod(F.xxhash64("item_idx", "_c"), F.col("_nsalt")), F.lit(0)).cast("int")
    parts = summed(rows.join(F.broadcast(hot), keys, "left").withColumn("_salt", salt), [*keys, "_salt"])
    return parts.groupBy(*keys).agg(vector_sum("_g").alias("_g"), vector_sum("rhs").alias("rhs"))


def foldin_gram(rows: DataFrame, factors: DataFrame, keys=("k_pct", "user_idx"),
                reg: float = FOLD_IN_REG, alpha: float = FOLD_IN_ALPHA, levels=None) -> DataFrame:
    """keys + (gram, rhs): G = sum c y y^T + reg I (row by row), b = sum c y, c = 1 + alpha x rating.

    rows holds keys, item_idx and rating; a null rating counts as 0. levels: see sums_by_level.
    """
    keys = list(keys)
    joined = rows.select(*keys, "item_idx", "rating").join(factors.select("item_idx", "features"), "item_idx")
    c = F.lit(1.0) + F.lit(float(alpha)) * F.coalesce(F.col("rating"), F.lit(0.0))
    summed = _grams(joined.select(*keys, "item_idx", c.alias("_c"), "features"), keys)
    if levels is not None:
        summed = _carried_on(summed, keys, ["_g", "rhs"], levels)
    d = F.size("rhs")
    gram = F.transform("_g", lambda x, i: x + F.when(i % (d + 1) == 0, F.lit(float(reg))).otherwise(F.lit(0.0)))
    return summed.select(*keys, gram.alias("gram"), "rhs")


def _solve_batches(batches):
    for pdf in batches:
        if len(pdf) == 0:
            yield pdf.drop(columns=["gram", "rhs"]).assign(vec=[])
            continue
        b = np.stack(pdf["rhs"].to_numpy()).astype(np.float64)
        d = b.shape[1]
        g = np.stack(pdf["gram"].to_numpy()).astype(np.float64).reshape(-1, d, d)
        x = np.linalg.solve(g, b[..., None])
        # one step of iterative refinement against the residual
        r = b[..., None] - g @ x
        x = (x + np.linalg.solve(g, r))[..., 0]
        out = pdf.drop(columns=["gram", "rhs"])
        out["vec"] = list(x)
        yield out


def fold_in_user(gram: DataFrame, keys=("k_pct", "user_idx")) -> DataFrame:
    """keys + vec: the solution of G x = b per row of foldin_gram (batched LU solve in numpy)."""
    ship_package(gram.sparkSession)
    keys = list(keys)
    schema = T.StructType(
        [gram.schema[k] for k in keys] + [T.StructField("vec", T.ArrayType(T.DoubleType()))]
    )
    return gram.select(*keys, "gram", "rhs").mapInPandas(_solve_batches, schema)


# SQL forms over the raw tables. Element-wise sums unnest each vector with its
# positions and aggregate per position.
ITEM_FACTOR_CTES = """
fdim AS (SELECT max(len(features)) AS d FROM item_factors),
fac AS (SELECT i.item_idx,
               coalesce(CAST(f.features AS DOUBLE[]), list_transform(range((SELECT d FROM fdim)), lambda x: 0.0)) AS features
        FROM items i LEFT JOIN item_factors f USING (parent_asin))
"""

ITEM_FACTOR_TABLE_SQL = f"""
WITH {PREPARED_CTES}, {ITEM_FACTOR_CTES}
SELECT item_idx, features FROM fac
"""

USER_MEAN_FACTOR_SQL = f"""
WITH {PREPARED_CTES}, {ITEM_FACTOR_CTES},
el AS (SELECT t.user_idx, unnest(f.features) AS x, unnest(range(len(f.features))) AS pos
       FROM indexed t JOIN fac f USING (item_idx) WHERE t.split = 'train')
SELECT user_idx, list(m ORDER BY pos) AS mean_factor
FROM (SELECT user_idx, pos, avg(x) AS m FROM el GROUP BY 1, 2) g GROUP BY user_idx
"""

MEAN_SEED_FACTOR_SQL = f"""
WITH {COLD_START_CTES}, {ITEM_FACTOR_CTES},
el AS (SELECT s.k_pct, s.user_idx, unnest(f.features) AS x, unnest(range(len(f.features))) AS pos
       FROM sim s JOIN fac f USING (item_idx) WHERE s.is_seed)
SELECT k_pct, user_idx, list(m ORDER BY pos) AS mean_factor
FROM (SELECT k_pct, user_idx, pos, avg(x) AS m FROM el GROUP BY 1, 2, 3) g GROUP BY 1, 2
"""

FOLDIN_GRAM_SQL = f"""
WITH {COLD_START_CTES}, {ITEM_FACTOR_CTES},
sr AS (SELECT s.k_pct, s.user_idx, 1 + 40 * coalesce(s.rating, 0.0) AS c, f.features AS y, len(f.features) AS d
       FROM sim s JOIN fac f USING (item_idx) WHERE s.is_seed),
ge AS (SELECT k_pct, user_idx, d, unnest(range(d * d)) AS pos,
              unnest(list_transform(range(d * d), lambda p: c * y[p // d + 1] * y[p % d + 1])) AS v FROM sr),
be AS (SELECT k_pct, user_idx, unnest(range(d)) AS pos, unnest(list_transform(y, lambda x: c * x)) AS v FROM sr),
g AS (SELECT k_pct, user_idx,
             list(s + CASE WHEN pos % (d + 1) = 0 THEN 0.01 ELSE 0.0 END ORDER BY pos) AS gram
      FROM (SELECT k_pct, user_idx, d, pos, sum(v) AS s FROM ge GROUP BY 1, 2, 3, 4) x GROUP BY 1, 2),
b AS (SELECT k_pct, user_idx, list(s ORDER BY pos) AS rhs
      FROM (SELECT k_pct, user_idx, pos, sum(v) AS s FROM be GROUP BY 1, 2, 3) x GROUP BY 1, 2)
SELECT k_pct, user_idx, gram, rhs FROM g JOIN b USING (k_pct, user_idx)
"""
