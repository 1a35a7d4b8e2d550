"""Find documents that contain benchmark questions, also with other numbers, names or units.

Both sides are brought to templates: numbers, capitalised words and units become
typed placeholders. Windows of five template tokens are joined by their hash.
For the pairs of a document and an item that share windows, the values behind
the placeholders are compared: a question asked again with other values replaces
each value by the same new one throughout, text that only happens to have the
same form does not. A document can hold a question several times, each with other
values, so every occurrence is judged by itself; windows that lie further apart are
also judged together, as an occurrence may be interrupted.

Windows with fewer than three literal words say too little and are left out. An
item that has no others gets wider ones that hold three, or, with a number and two
literal words in all, is one window. What has still fewer would match any text.
Every item is also searched for by its plain words in any letter case, as a copy in
capitals or without them has another template. Either search is enough.

Items that differ only in their values, with equal values in the same places, are one template. Documents are
matched with templates, so a benchmark made from a few forms gives a row for each document and form, not one for
each document and item. classes() says which items share a template.

An item counts as contained when at least `min_share` of its windows occur in the
document with consistent values in one occurrence. Items with fewer than five words are one
window of their own length. Null and empty texts match nothing.

The windows of documents are hashed and compared where they are read; only
matches are shuffled. The benchmark's windows are broadcast when their number is
below the session's limit, and joined by a shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coldrank.llm.common import let, read_table
from coldrank.session import checked_broadcast, reliable_checkpoint

WINDOW = 5
LEAST_LITERALS = 3
MIN_SHARE = 0.5
# Of an item's values, the share that must be replaced by the same value throughout.
MIN_CONSISTENT = 0.8

NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
UNITS = (
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg gram grams lb lbs pound pounds ounce ounces "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month "
    "months year years dollar dollars cent cents euro euros percent degrees"
).split()
# Capitalised because they begin a question, not as names.
ASKING = "What Who Whom Whose Which When Where Why How Is Are Was Were Do Does Did Can Could Will Would Should Has Have If".split()
# Tokens end at white space and at the punctuation that questions are re-typed with.
GAP = r"[\x20\x09-\x0D.,;:!?\"'()$€£+]+"


def _typed(word: Column, literal: Column) -> Column:
    """The placeholder of a word, or `literal` for a literal word. Most words are decided by their first character."""
    first = F.ascii(word)
    return (
        F.when(
            first >= ord("a"),
            F.when((first >= 128) & word.rlike(r"^\p{Lu}"), F.lit(NAME)).when(word.isin(UNITS), F.lit(UNIT)).otherwise(literal),
        )
        .when(first >= ord("A"), F.when(word.isin(ASKING), F.lower(literal)).otherwise(F.lit(NAME)))
        .when((first >= ord("0")) & (first <= ord("9")), F.lit(NUMBER))
        .otherwise(literal)
    )


def _is_typed(word: Column) -> Column:
    return _typed(word, F.lit(None).cast("string")).isNotNull()


def _window_hashes(tokens: Column, width: int, typed: bool) -> Column:
    """A hash for every run of `width` tokens, with placeholders if typed."""

    def after(hashes: Column, skip: int, step: int) -> Column:
        return F.slice(hashes, F.lit(skip + 1), F.greatest(F.size(hashes) - step, F.lit(0)))

    plain = F.transform(tokens, lambda w: F.xxhash64(_typed(w, w) if typed else F.lower(w)))

    def joined(hashes: Column, n: int) -> Column:
        """Runs of n tokens: a run of the largest power of two below n, and one that ends where the run ends."""
        if n == 1:
            return hashes
        part = 1 << (n - 1).bit_length() - 1
        return let(
            joined(hashes, part),
            lambda h: F.zip_with(after(h, 0, n - part), after(h, n - part, n - part), lambda a, b: F.xxhash64(a, b)),
        )

    return joined(plain, width)


def _tokens(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def _windows(table: DataFrame, key: str, width: int, forms: list[bool]) -> DataFrame:
    """(key, _each, _at, hash) of every window of a table's texts, in each form (typed or not) after the other.

    _each is the number of windows in one form, so the texts are read and cut into words once for all.
    """
    hashed = table.select(key, _tokens(F.col("text")).alias("_tokens"))
    hashes = F.concat(*(_window_hashes(F.col("_tokens"), width, typed) for typed in forms))
    hashed = hashed.select(key, (F.size("_tokens") - (width - 1)).alias("_each"), hashes.alias("_hashes"))
    # the outer form: for the plain one, Spark adds a filter on the array's size, which hashes every text twice
    return hashed.select(key, "_each", F.posexplode_outer("_hashes").alias("_at", "hash"))


def classes(items: DataFrame) -> DataFrame:
    """(item_id, text, template): items with one template are the same question with other values.

    The template is a hash of the literal words and, in place of each value, its kind and where it first occurred.
    Items without a word have none and are left out.
    """
    texts = items.select("text").distinct().select(F.md5("text").alias("_key"), F.posexplode(_tokens(F.col("text"))).alias("_at", "_word"))
    first = F.min("_at").over(Window.partitionBy("_key", "_word")).cast("string")
    word = F.col("_word")
    form = F.when(_is_typed(word), F.concat(_typed(word, F.lit("")), first)).otherwise(F.lower(word))
    formed = texts.select("_key", F.struct("_at", form.alias("form")).alias("_form"))
    hashed = formed.groupBy("_key").agg(F.xxhash64(F.array_sort(F.collect_list("_form"))).alias("template"))
    return items.withColumn("_key", F.md5("text")).join(hashed, "_key").select("item_id", "text", "template")


def _item_windows(items: DataFrame) -> DataFrame:
    """Templates (as item_id) with the tokens of their texts, once for each form: window width, positions of windows that say enough.

    All texts of a template have the same typed windows, so these are taken from one.
    """
    staged = items.withColumn("_tokens", _tokens(F.col("text"))).filter(F.size("_tokens") > 0)
    staged = staged.withColumn("width", F.least(F.size("_tokens"), F.lit(WINDOW)))
    starts = F.sequence(F.lit(0), F.size("_tokens") - F.col("width"))
    plain = staged.withColumn("telling", starts).withColumn("typed", F.lit(False))
    # positions of literal words, and the narrowest window that holds enough of them
    n_tokens = F.size("_tokens")
    literal = F.filter(F.transform("_tokens", lambda w, i: F.when(~_is_typed(w), i)), lambda i: i.isNotNull())
    staged = staged.withColumn("_literal", literal)
    spans = F.zip_with("_literal", F.slice("_literal", LEAST_LITERALS, n_tokens), lambda a, b: b - a + 1)
    numbered = F.exists("_tokens", lambda w: _typed(w, F.lit("")) == NUMBER)
    whole = (F.size("_literal") == n_tokens) | ((F.size("_literal") >= 2) & numbered)
    width = F.coalesce(F.greatest(F.array_min(F.filter(spans, lambda x: x.isNotNull())), F.col("width")), F.col("width"))
    enough = F.size("_literal") >= LEAST_LITERALS
    staged = staged.withColumn("width", F.when(enough, width).when(whole, n_tokens)).filter("width IS NOT NULL")
    staged = staged.withColumn("_first", F.row_number().over(Window.partitionBy("item_id").orderBy("text"))).filter("_first = 1").drop("_first")
    # a window says enough if it holds a literal word and the last of the fewest that must follow
    last = F.least(F.lit(LEAST_LITERALS), F.size("_literal"))
    runs = F.zip_with("_literal", F.slice("_literal", last, n_tokens), lambda a, b: F.when(
        b.isNotNull(), F.struct(a.alias("first"), b.alias("last"))))
    starts = let(F.struct(F.col("width").alias("width"), n_tokens.alias("n")), lambda x: F.transform(
        F.filter(runs, lambda y: y.isNotNull() & (y["last"] - y["first"] < x["width"])),
        lambda y: F.sequence(F.greatest(y["last"] - x["width"] + 1, F.lit(0)), F.least(y["first"], x["n"] - x["width"]))))
    telling = F.array_distinct(F.flatten(starts))
    typed = staged.withColumn("telling", telling).drop("_literal")
    return plain.unionByName(typed.filter(F.size("telling") > 0).withColumn("typed", F.lit(True)))


def matches(docs: DataFrame, items: DataFrame, min_share: float = MIN_SHARE, doc_id: str = "doc_id",
            item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row per document and template it contains: share of windows found, consistent values.

    item_id is the smallest id of the template's items, n_items their number. A repeated document id counts as one text
    that has the windows of all its rows; of a repeated item id, each text is an item.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).filter("doc_id IS NOT NULL")
    items = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).filter("item_id IS NOT NULL").distinct()
    members = reliable_checkpoint(classes(items))
    items = reliable_checkpoint(_item_windows(members.select(F.col("template").alias("item_id"), "text").distinct()))
    hits = None
    # widths are at most WINDOW, so these are a few passes at most, and one for ordinary benchmarks
    passes: dict[int, list[bool]] = {}
    for width, typed in sorted(tuple(r) for r in items.select("width", "typed").distinct().collect()):
        passes.setdefault(width, []).append(typed)
    for width, forms in passes.items():
        wanted = None
        for typed in forms:
            own = items.filter((F.col("width") == width) & (F.col("typed") == typed))
            telling = own.select("item_id", F.explode("telling").alias("_at")).distinct()
            part = _windows(own, "item_id", width, [typed]).join(telling, ["item_id", "_at"])
            part = part.select("item_id", F.col("_at").alias("item_at"), "hash", F.lit(typed).alias("typed")).distinct()
            wanted = part if wanted is None else wanted.union(part)
        second = F.col("_at") >= F.col("_each")
        found = _windows(docs, "doc_id", width, forms).join(checked_broadcast(wanted), "hash")
        found = found.filter(F.col("typed") == F.when(second, F.lit(forms[-1])).otherwise(F.lit(forms[0]))).select(
            "doc_id", "item_id", "typed", (F.col("_at") % F.col("_each")).alias("doc_at"), "item_at", F.lit(width).alias("width")
        )
        hits = found if hits is None else hits.union(found)
    if hits is None:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, n_items bigint, share double, consistent double")
    hits = reliable_checkpoint(hits)

    sizes = items.groupBy("item_id", "typed").agg(F.max(F.size("telling")).alias("n_windows"), F.max(F.size("_tokens")).alias("n_tokens"))
    share = F.least(F.count_distinct("item_at") / F.first("n_windows"), F.lit(1.0)).alias("share")
    likely = hits.join(sizes, ["item_id", "typed"]).groupBy("doc_id", "item_id", "typed").agg(share, F.first("n_tokens").alias("n_tokens"), F.first("n_windows").alias("n_windows"))
    likely = reliable_checkpoint(likely.filter(F.col("share") >= min_share))
    copies = likely.filter("NOT typed").select("doc_id", "item_id", "share", F.lit(1.0).alias("consistent"))
    likely = likely.filter("typed").drop("share")
    near = _occurrences(hits.join(likely, ["doc_id", "item_id", "typed"]))
    pair = ["doc_id", "item_id", "occurrence"]
    shares = near.groupBy(*pair).agg(share).filter(F.col("share") >= min_share)
    near = reliable_checkpoint(near.join(shares, pair).select(*pair, "share", "doc_at", "item_at", "width"))

    # the values behind the placeholders, for the likely occurrences alone
    concerned = checked_broadcast(likely.select("doc_id").distinct())
    doc_words = docs.join(concerned, "doc_id", "left_semi").select("doc_id", _tokens(F.col("text")).alias("_doc"))
    at = F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("i")
    aligned = near.select(*pair, "doc_at", "item_at", at).select(
        *pair, (F.col("doc_at") + F.col("i")).alias("d"), (F.col("item_at") + F.col("i")).alias("t")
    ).distinct()
    of_doc = doc_words.select("doc_id", F.posexplode("_doc").alias("d", "doc_value"))
    of_item = items.filter("typed").select("item_id", F.posexplode("_tokens").alias("t", "item_value")).filter(
        _is_typed(F.col("item_value"))
    )
    values = aligned.join(of_item, ["item_id", "t"]).join(of_doc, ["doc_id", "d"])
    counts = values.groupBy(*pair, "item_value", "doc_value").agg(F.count(F.lit(1)).alias("n"))
    kept = counts.groupBy(*pair, "item_value").agg(F.max("n").alias("same"), F.sum("n").alias("n"))
    agreed = kept.groupBy(*pair).agg((F.sum("same") / F.sum("n")).alias("consistent"))
    judged = near.select(*pair, "share").distinct().join(agreed, pair, "left")
    judged = judged.withColumn("consistent", F.coalesce("consistent", F.lit(1.0))).filter(F.col("consistent") >= MIN_CONSISTENT)
    found = judged.select("doc_id", "item_id", "share", "consistent").union(copies)
    named = members.groupBy(F.col("template").alias("_template")).agg(F.min("item_id").alias("item_id"), F.count_distinct("item_id").alias("n_items"))
    found = found.withColumnRenamed("item_id", "_template").join(checked_broadcast(named), "_template")
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("share", "consistent", "n_items")).alias("best"))
    return best.select("doc_id", "item_id", "best.n_items", "best.share", "best.consistent")


def _occurrences(hits: DataFrame) -> DataFrame:
    """hits once for each occurrence they may belong to.

    These are the windows in line with each other, those together with their neighbours (words were put in or left
    out), and all of the document.
    """
    hits = hits.withColumn("_line", F.col("doc_at") - F.col("item_at"))
    lines = Window.partitionBy("doc_id", "item_id").orderBy("_line")
    apart = F.col("_line") - F.lag("_line").over(lines) > F.greatest(F.col("n_tokens") / 4, F.lit(1))
    hits = hits.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("long"))
    hits = hits.withColumn("_near", F.sum("_apart").over(lines))
    kinds = [("line", F.col("_line")), ("near", F.col("_near")), ("all", F.lit(0))]
    names = F.array(*(F.concat(F.lit(f"{kind} "), value.cast("string")) for kind, value in kinds))
    return hits.withColumn("occurrence", F.explode(names)).drop("_line", "_apart", "_near")


def without_benchmark(docs: DataFrame, items: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    found = checked_broadcast(matches(docs, items, min_share).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the smallest item of that template and how well it matches."""
    return matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
