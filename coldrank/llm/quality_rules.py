"""Rule ledger: judge every text by every rule once, and apply policies to the stored bits.

measure() computes the measurements of a text, ledger() turns them into one bit
per failed rule, judge() applies a versioned policy (a mask of rules) to the
bits, and ablation() says from the bits alone what each rule of a policy
rejects by itself. Changing a policy never reads the texts again.

All of it is column expressions: a text's measurements come from its own row, so
there is no shuffle, and a very long text costs only its own row.

A null text has no words and fails the rule on the number of words. Extra
columns of the input pass through; a column named like an output is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldrank.llm.common import let, read_table, words

WINDOW_WORDS = 8
SYMBOLS = "[#*$%&|<>]"

# Each rule fails a text whose measurements fulfil the condition. The position is the rule's bit:
# append new rules, never reorder.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 20 * n_words"),
)

# Policies by version: the names of the rules that reject a text.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_windows"),
    "prose-1": ("few_words", "repeated_windows", "symbols", "repeated_lines", "short_words", "long_words"),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def _window_hashes(tokens: Column) -> Column:
    """A hash of every run of eight words, by doubling: pairs, fours, eights."""

    def joined(hashes: Column, step: int) -> Column:
        return let(
            hashes,
            lambda h: F.zip_with(
                F.slice(h, F.lit(1), F.greatest(F.size(h) - step, F.lit(0))),
                F.slice(h, F.lit(step + 1), F.greatest(F.size(h) - step, F.lit(0))),
                lambda a, b: F.xxhash64(a, b),
            ),
        )

    return joined(joined(joined(F.transform(tokens, lambda w: F.xxhash64(w)), 1), 2), 4)


def _words_in_repeated_windows(hashes: Column) -> Column:
    """How many words lie in windows that occur twice or more."""

    def covered(ordered: Column) -> Column:
        again = F.filter(
            ordered, lambda p, i: (F.get(ordered, i - 1)["h"] == p["h"]) | (F.get(ordered, i + 1)["h"] == p["h"])
        )
        return let(
            F.sort_array(F.transform(again, lambda p: p["i"])),
            lambda at: F.aggregate(
                F.transform(
                    at,
                    lambda x, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW_WORDS))),
                ),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # most texts repeat no window: those skip the sort
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(let(ordered, covered))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that the rules use to each row.

    n_words; word_chars, the characters in words; n_symbols; n_lines, the lines
    that hold a word, and n_dup_lines, those equal to an earlier one;
    n_repeat_words, the words in eight-word windows that occur twice or more.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    staged = docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
    staged = staged.withColumn("_windows", _window_hashes(F.col("_words")))
    return staged.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(content, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _words_in_repeated_windows(F.col("_windows")),
    }).drop("_words", "_lines", "_windows")


def ledger(measured: DataFrame) -> DataFrame:
    """Add failed_rules, one bit per rule that the row's measurements fail."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, condition) in enumerate(RULES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failed_rules", total.cast("long"))


def judge(entries: DataFrame, policy: str, column: str = "kept") -> DataFrame:
    """Add whether a row passes every rule of a policy."""
    return entries.withColumn(column, F.col("failed_rules").bitwiseAND(F.lit(mask(policy))) == 0)


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: one row per rule, from the stored bits alone.

    n_failed rows fail the rule, n_only fail no other rule of the policy and
    would be kept without it. Rows are first counted by their bits, so at most
    two to the number of rules rows leave the tasks.
    """
    patterns = entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(policy))).alias("bits")).agg(
        F.count(F.lit(1)).alias("n")
    )
    names = [name for name, _ in RULES]
    rules = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(1 << names.index(name)).cast("long").alias("bit"))
        for name in POLICIES[policy]
    ])
    return (
        patterns.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge(judge(ledger(measure(docs)), "base-1", "_base"), "prose-1")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~F.col("_base")).alias("base_failed"), "kept", "failed_rules",
    )
