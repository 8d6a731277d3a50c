"""Quality rules: every rule is evaluated once per document and its failures are kept as bits.

The ledger of measurements and failure bits is computed once. Policies (named, versioned sets of
rules) are then bit masks over it: applying another policy, or asking which rule alone rejects how
many documents, never reads the texts again. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.llm.tables import whole_rows
from thermograph.llm.words import SPACE_CHARACTERS

SYMBOLS = "[#*$%&|<>]"

# Rules by name, each a condition that a document fails. A rule's place is its bit: add new rules at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
}

# Versioned policies: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_words"),
    "web-1": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals"),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside array functions."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur at least twice among ``words``.

    Windows are sorted by hash with their position, so equal ones are neighbours; the positions of
    repeated ones are sorted again, and each covers three words less what the next one covers too.
    """
    windows = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    n = F.size(words)
    return F.when(n < 4, F.lit(0)).otherwise(let(F.slice(windows, 1, F.greatest(n - 2, F.lit(0))), covered)).cast("bigint")


def covered(hashes: Column) -> Column:
    """Words covered by the windows whose value in ``hashes`` occurs more than once."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeats(s: Column) -> Column:
        alike = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, k: alike(x, k - 1) | alike(x, k + 1)), lambda x: x["i"]))

    def length(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - x, F.lit(3)))), F.lit(0), lambda a, x: a + x
        )

    # Most texts repeat nothing: comparing the number of distinct windows is enough for them.
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(placed, lambda s: let(repeats(s), length)))


def measured(df: DataFrame, column: str = "text") -> DataFrame:
    """Adds the measurements of each whole text; null and empty texts measure zero.

    Columns of ``df`` with the same names are replaced:
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words`` and ``n_capitals``.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    bare = F.trim(text, F.lit(SPACE_CHARACTERS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(SPACE_CHARACTERS)) != "")
    of_words = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n"),
            F.length(F.array_join(w, "")).cast("bigint").alias("chars"),
            repeated_words(w).alias("repeated"),
        ),
    )
    of_lines = let(lines, lambda x: F.struct(F.size(x).cast("bigint").alias("n"), F.size(F.array_distinct(x)).alias("different")))
    counted = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("bigint")
    measurements = {
        "n_words": F.col("words.n"),
        "word_chars": F.col("words.chars"),
        "n_symbols": F.col("symbols"),
        "n_lines": F.col("lines.n"),
        "n_dup_lines": F.col("lines.n") - F.col("lines.different"),
        "n_repeat_words": F.col("words.repeated"),
        "n_capitals": F.col("capitals"),
    }
    found = whole_rows(df, words=of_words, lines=of_lines, symbols=counted(SYMBOLS), capitals=counted("[A-Z]"))
    own = [F.col("row")[c].alias(c) for c in df.columns if c not in measurements]
    return found.select(*own, *[c.alias(n) for n, c in measurements.items()])


def ledger(df: DataFrame, column: str = "text", rules: Mapping[str, str] = RULES) -> DataFrame:
    """``df`` with its measurements and ``failed_rules``, a bit for each rule that the document fails."""
    bits = [F.when(F.expr(test), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, test in enumerate(rules.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured(df, column).withColumn("failed_rules", total)


def mask(policy: str, rules: Mapping[str, str] = RULES) -> int:
    """The bits of the rules of a policy."""
    return sum(1 << list(rules).index(name) for name in POLICIES[policy])


def passes(policy: str) -> Column:
    """True where a row of the ledger fails no rule of ``policy``."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policy))) == 0


def accepted(df: DataFrame, policy: str, column: str = "text") -> DataFrame:
    """The rows of ``df`` that fail no rule of ``policy``, as they are."""
    return ledger(whole_rows(df, text=F.col(column))).where(passes(policy)).select("row.*")


def ablations(scored: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only this rule rejects."""
    names = list(RULES)
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask(policy)))
    counts = scored.groupBy(failed.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rule = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << names.index(n)).cast("bigint").alias("bit")) for n in POLICIES[policy]]))
    each = counts.select("bits", "n", rule.alias("r")).select("bits", "n", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("failed_alone"),
    )
