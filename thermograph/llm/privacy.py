"""Personal data: direct identifiers by pattern, and terms that reveal them by how they occur together.

Addresses and numbers are found by pattern and test. A word can give the same person away: where it
hardly ever occurs in a text without a certain identifier, reading the word is as good as reading the
identifier. Corpus counts tell how much of an identifier's information each word beside it discloses;
words above the threshold are masked too. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.llm.quality import let
from thermograph.llm.tables import stored, whole_rows

# Patterns by kind, in the order of their spans. Runs are possessive and begin where a match can
# begin, so that long runs of letters or digits take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this character has no match of the kind.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}

IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Words may hold apostrophes and hyphens, but neither begin nor end with them.
BEFORE, AFTER = r"(?<![\p{L}\p{M}\p{N}])", r"(?![\p{L}\p{M}\p{N}])"
TERM = BEFORE + r"\p{L}[\p{L}\p{M}\p{N}]*+(?:['-][\p{L}\p{M}\p{N}]++)*+"
# Words of one or two letters are names only where they are not in lower case.
PARTICLE = r"^\p{Ll}\p{Ll}?$"
BLOCK = 64
LEAST_TEXTS = 3
DISCLOSURE = 0.9


def valid(kind: str, match: Column) -> Column:
    """Whether a match of the pattern is one of its kind."""
    digits = F.regexp_replace(match, "[^0-9]+", "")
    if kind == "ip":
        return match.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.expr("true").eqNullSafe(F.call_function("luhn_check", digits))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def blocks(values: Column) -> Column:
    """``values`` in order, cut into arrays of up to :data:`BLOCK`.

    A fold that collects its results copies them at every step. Folding blocks one by one keeps those copies
    short, so that time grows with the number of values and not with its square.
    """
    starts = lambda all: F.sequence(F.lit(0), F.floor((F.size(all) - 1) / BLOCK).cast("int"))
    return let(values, lambda all: F.transform(starts(all), lambda k: F.slice(all, k * BLOCK + 1, BLOCK)))


def matches(text: Column, pattern: Column, kind: Column, order: int, test=lambda match: F.lit(True)) -> Column:
    """Spans of the leftmost matches of ``pattern`` that do not overlap and pass ``test``.

    Bounds are code points, the end exclusive. What lies between the matches gives their places:
    each begins behind all earlier matches and gaps.
    """
    span = "struct<start:int,rank:int,end:int,kind:string,value:string>"
    none = F.array().cast(f"array<{span}>")

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
        lengths = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
        def step(state: Column, x: Column) -> Column:
            start = state["at"] + x["gap"]
            end = start + F.length(x["match"])
            made = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), kind.alias("kind"), x["match"].alias("value")).cast(span)
            return F.struct(end.alias("at"), F.when(test(x["match"]), F.concat(state["spans"], F.array(made))).otherwise(state["spans"]).alias("spans"))

        def spans(block: Column, begin: Column) -> Column:
            return F.aggregate(block, F.struct(begin.alias("at"), none.alias("spans")), step)["spans"]

        def begins(parts: Column) -> Column:
            sizes = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda n, x: n + x["gap"] + F.length(x["match"])))
            return F.aggregate(sizes, F.array(F.lit(0)), lambda all, n: F.concat(all, F.array(F.element_at(all, -1) + n)))

        return let(blocks(lengths), lambda parts: F.flatten(F.zip_with(parts, F.slice(begins(parts), 1, F.size(parts)), spans)))

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(F.size(found) == 0, none).otherwise(placed(found)))


def identifiers(text: Column) -> Column:
    """All direct identifiers in ``text``, by start and then by kind."""
    kinds = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        found = matches(text, F.lit(pattern), F.lit(kind), order, lambda m, kind=kind: valid(kind, m))
        kinds.append(F.when(F.contains(text, F.lit(NEEDED[kind])), found) if kind in NEEDED else found)
    return F.sort_array(F.flatten(F.array_compact(F.array(*kinds))))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def words(text: Column) -> Column:
    """All words in ``text`` outside addresses, as they are written."""
    prose = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.regexp_extract_all(prose, F.lit(TERM), F.lit(0))


def lowered(terms: Column) -> Column:
    """The distinct ``terms`` in lower case."""
    return F.array_distinct(F.transform(terms, F.lower))


def different_texts(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Each text of ``texts`` once. Only texts that have copies are brought together."""
    copied = stored(found.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "copies")
    hashed = texts.select(F.xxhash64("text").alias("hash"), "text")
    return hashed.join(copied, "hash", "left_anti").union(hashed.join(copied, "hash", "left_semi").dropDuplicates(["hash"]))


def disclosing_terms(found: DataFrame, texts: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """Pairs ``value``, ``term`` where the term reveals the identifier.

    Of the identifier's information -log p(value), a term discloses log(p(value, term) / p(value) /
    p(term)). All probabilities are shares of the corpus' different texts, so copies change nothing.
    Pairs seen in fewer than three texts are no evidence.
    """
    total = F.lit(float(found.select("hash").distinct().count()))
    held = found.select("hash", F.explode("base.value").alias("value")).distinct()
    values = held.groupBy("value").agg(F.count(F.lit(1)).alias("with_value")).where(F.col("with_value") >= LEAST_TEXTS)
    everywhere = different_texts(found, texts).select(F.explode(lowered(words(F.col("text")))).alias("term"))
    terms = everywhere.groupBy("term").agg(F.count(F.lit(1)).alias("with_term")).where(F.col("with_term") >= LEAST_TEXTS)
    beside = found.select("hash", F.explode("terms").alias("term")).distinct().join(terms, "term")
    known = F.log(total / F.col("with_value"))
    # No term discloses more than its own information, so common words are never paired.
    rare = F.log(total / F.col("with_term")) >= threshold * known
    named = held.join(values, "value").withColumnRenamed("hash", "_hash")
    pairs = beside.join(named, (F.col("hash") == F.col("_hash")) & rare).groupBy("value", "term", "with_value", "with_term").agg(F.count(F.lit(1)).alias("both"))
    told = F.log(total * F.col("both") / F.col("with_value") / F.col("with_term"))
    return stored(pairs.where((F.col("both") >= LEAST_TEXTS) & (known > 0) & (told >= threshold * known)).select("value", "term"), "pairs")


def personal_data(df: DataFrame, id: str = "doc_id", column: str = "text", threshold: float = DISCLOSURE) -> DataFrame:
    """One row per row of ``df``: ``id``, ``hash`` of the text, ``base`` and ``spans``.

    ``base`` are the direct identifiers, ``spans`` these and the revealing terms, each an array of
    ``start``, ``rank``, ``end``, ``kind`` and ``value`` in order. Null and empty texts have none.
    """
    texts = df.select(F.col(id).alias("id"), F.coalesce(F.col(column), F.lit("")).alias("text"))
    names = lowered(F.filter(words(F.col("text")), lambda w: ~w.rlike(PARTICLE)))
    found = texts.withColumn("base", identifiers(F.col("text")))
    found = stored(found.select("id", F.xxhash64("text").alias("hash"), "base", F.when(F.size("base") > 0, names).alias("terms")), "identifiers")
    revealing = disclosing_terms(found, texts, threshold)
    of_text = found.select("hash", F.explode("base.value").alias("value")).distinct().join(revealing, "value").groupBy("hash").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    # One pattern per text: any of its revealing terms as a whole word, in either case. Addresses are passed over whole.
    longest_first = F.reverse(F.array_sort("terms"))
    anyone = F.concat(F.lit(f"(?iu){PATTERNS['email']}|{BEFORE}(?:"), F.array_join(longest_first, "|"), F.lit(f"){AFTER}"))
    hits = texts.withColumn("hash", F.xxhash64("text")).join(of_text, "hash").withColumn("pattern", anyone)
    outside = matches(F.col("text"), F.col("pattern"), F.lit("term"), len(PATTERNS), lambda m: ~F.contains(m, F.lit("@")))
    extra = hits.select("hash", outside.alias("extra")).dropDuplicates(["hash"])
    every = F.when(F.col("extra").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "extra")))
    return found.join(extra, "hash", "left").select(F.col("id").alias(id), "hash", "base", every.alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, as in ``[email]``; terms are taken out."""

    def mask_block(done: Column, block: Column) -> Column:
        """Adds the text up to the end of the block's last span, cut out of the whole text once."""
        begin = done["at"]
        end = F.greatest(begin, F.array_max(F.transform(block, lambda s: s["end"])))
        piece = F.substring(text, begin + 1, end - begin)

        def step(state: Column, s: Column) -> Column:
            kept = F.substring(state["piece"], state["at"] - begin + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
            label = F.when((s["start"] < state["at"]) | (s["kind"] == "term"), "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
            return F.struct(state["piece"].alias("piece"), F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], kept, label).alias("out"))

        masked_piece = F.aggregate(block, F.struct(piece.alias("piece"), begin.alias("at"), F.lit("").alias("out")), step)["out"]
        return F.struct(end.alias("at"), F.concat(done["pieces"], F.array(masked_piece)).alias("pieces"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    rest = lambda done: F.concat(F.array_join(done["pieces"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(blocks(spans), nothing, mask_block, rest))


def sanitised(df: DataFrame, id: str = "doc_id", column: str = "text", threshold: float = DISCLOSURE) -> DataFrame:
    """``df`` with personal data masked in ``column``; null texts stay null."""
    found = personal_data(df, id, column, threshold).where(F.size("spans") > 0).select("hash", "spans").dropDuplicates(["hash"])
    both = whole_rows(df, hash=F.xxhash64(column)).join(found, "hash", "left")
    own = {c: F.col("row")[c] for c in df.columns}
    changed = F.when(F.col("spans").isNull(), own[column]).otherwise(masked(own[column], F.col("spans")))
    return both.select([c.alias(n) for n, c in (own | {column: changed}).items()])
