"""Quality rules evaluated once per document and kept in a ledger.

The ledger holds each document's measurements and one bit per failed rule.
Policies are versioned sets of bits, so a new policy, or the question what a
rule changes, needs no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = " \t\n\x0b\x0c\r"

#: Rule name to its failure condition over the measurements. A rule's bit is its place here; append only.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines",
}

#: Policy version to the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words between ASCII white space, unchanged."""
    bare = F.btrim(text, F.lit(_SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\t-\\r]+"))


def repeated_window_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice."""
    def of_windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))

    def repeated_starts(pairs: Column) -> Column:
        def repeats(i: Column) -> Column:
            return ((i > 0) & (F.get(pairs, i - 1)["h"] == pairs[i]["h"])) | (F.get(pairs, i + 1)["h"] == pairs[i]["h"])

        at = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda i: F.coalesce(repeats(i), F.lit(False)))
        return F.sort_array(F.transform(at, lambda i: pairs[i]["i"]))

    def covered(starts: Column) -> Column:
        none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(starts, none, lambda a, s: F.struct(
            (s + 3).alias("end"), (a["n"] + s + 3 - F.greatest(s, a["end"])).alias("n")), lambda a: a["n"])

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(pairs, lambda p: covered(repeated_starts(p))))

    return F.when(F.size(words) < 4, 0).otherwise(_let(words, lambda w: _let(of_windows(w), count)))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failures`` (a bit per entry of ``RULES``) of every document.

    Measurements: ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_lines`` (lines with
    a word), ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words``. A
    null or blank text measures 0 throughout. Repeated rows stay; null ids are
    allowed. Other columns are not read. Each text is read once, without a shuffle.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def measure(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")

        def of_words(w: Column) -> Column:
            return F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                            repeated_window_words(w).cast("long").alias("n_repeat_words"))

        def of_lines(found: Column) -> Column:
            return F.struct(F.size(found).cast("long").alias("n_lines"),
                            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"))

        symbols = F.length(t) - F.length(F.regexp_replace(t, r"[#*$%&|<>]+", ""))
        return F.struct(_let(words_of(t), of_words).alias("w"), _let(lines, of_lines).alias("l"),
                        symbols.cast("long").alias("n_symbols"))

    measured = docs.select("doc_id", F.explode(F.array(_let(text, measure))).alias("m")).select(
        "doc_id", "m.w.*", "m.l.*", "m.n_symbols")
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0) for bit, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def policy_mask(version: str) -> int:
    """The bits of the rules that a policy rejects by."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[version])


def keeps(version: str) -> Column:
    """Whether the policy keeps a ledger row."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(ledger: DataFrame, version: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those kept if only this rule were dropped."""
    mask = policy_mask(version)
    failed = F.col("failures").bitwiseAND(F.lit(mask))
    bits = {rule: 1 << list(RULES).index(rule) for rule in POLICIES[version]}
    counts = ledger.agg(*(F.count_if(failed.bitwiseAND(F.lit(b)) != 0).alias(f"{r}_fails") for r, b in bits.items()),
                        *(F.count_if(failed == b).alias(f"{r}_alone") for r, b in bits.items()))
    rows = F.array(*(F.struct(F.lit(r).alias("rule"), F.col(f"{r}_fails").alias("fails"), F.col(f"{r}_alone").alias("saved"))
                     for r in bits))
    return counts.select(F.inline(rows))
