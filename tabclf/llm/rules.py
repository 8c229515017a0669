"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit for each
failed rule. A policy is a named set of rules, so keeping or dropping a document under any policy
is one bitwise comparison, and the effect of leaving a rule out is counted from the number of
documents per bit pattern, without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Rule name -> condition under which a document fails, over the ledger's measurements. The place
#: of a rule gives its bit: add new rules at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "mostly_capitals": "100 * n_capitals > 40 * word_chars",
}

#: The rules that each version of the policy applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "1": ("few_words", "repeated_windows", "many_symbols", "odd_word_length"),
    "2": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    """The failure bits that a policy minds."""
    return sum(1 << list(RULES).index(name) for name in POLICIES[policy])


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs more than once.

    Sorting (hash, place) puts equal windows side by side. The places of those with an equal
    neighbour, in order, then give the covered words: each adds what the one before it left.
    """
    bind = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    beside = lambda p, i, step: F.coalesce(F.get(p, i + step)["h"] == F.get(p, i)["h"], F.lit(False))
    places = bind(pairs, lambda p: F.filter(p, lambda _, i: beside(p, i, -1) | beside(p, i, 1)))
    places = F.sort_array(F.transform(places, lambda p: p["i"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    add = lambda a, i: F.struct(
        (i + WINDOW).alias("end"), (a["total"] + i + WINDOW - F.greatest(a["end"], i)).alias("total")
    )
    return F.aggregate(places, start, add, lambda a: a["total"])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failure bits of every whole text, one row per input row.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_lines``, ``n_capitals`` and ``failures``, whose bit k is set when rule
    k of :data:`RULES` fails. Null and empty texts measure zero; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"), lines.alias("lines"))
    hashes = F.when(
        F.size("words") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))
    count = lambda pattern: F.length(F.regexp_replace("text", pattern, "")).cast("bigint")
    measured = words.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        count(f"[^{SYMBOLS}]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("lines").cast("bigint").alias("n_lines"),
        count(r"[^\p{Lu}]+").alias("n_capitals"),
        hashes.alias("hashes"),
    )
    unique = F.size(F.array_distinct("hashes")) == F.size("hashes")
    measured = measured.withColumn(
        "n_repeat_words", F.when(unique, 0).otherwise(_repeated_words(F.col("hashes"))).cast("bigint")
    )
    failures = sum(F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values()))
    return measured.drop("hashes").withColumn("failures", failures.cast("bigint"))


def passes(failures: Column, policy: str) -> Column:
    return failures.bitwiseAND(F.lit(policy_mask(policy))) == 0


def apply_policy(ledger: DataFrame, policy: str = "2") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept`` under a version of the policy."""
    return ledger.withColumns({"base_failed": ~passes(F.col("failures"), "base"), "kept": passes(F.col("failures"), policy)})


def ablations(ledger: DataFrame, policy: str = "2") -> DataFrame:
    """For each rule of a policy: ``(rule, failed, only)``, the documents that fail it and those
    that the policy would keep without it. The ledger is reduced to bit patterns first."""
    patterns = ledger.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    mask, rows = policy_mask(policy), []
    for name in POLICIES[policy]:
        bit = 1 << list(RULES).index(name)
        minded = F.col("failures").bitwiseAND(F.lit(mask))
        rows.append(
            F.struct(
                F.lit(name).alias("rule"),
                F.coalesce(F.sum(F.when(minded.bitwiseAND(F.lit(bit)) != 0, F.col("n"))), F.lit(0)).alias("failed"),
                F.coalesce(F.sum(F.when(minded == bit, F.col("n"))), F.lit(0)).alias("only"),
            )
        )
    return patterns.agg(F.array(*rows).alias("rules")).select(F.inline("rules"))
