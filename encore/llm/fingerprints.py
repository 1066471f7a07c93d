"""Fingerprints that texts with mostly the same telling words have mostly in common.

Only terms within a band of document frequency count: common ones say nothing about a
text, and rare ones are often slips. These terms, the lexicon, are dealt at random into
PARTS parts, and each part has a chain of random lexicons, each half the one before. For each
part, a text's terms within the smallest lexicon that holds any of them are sorted and
hashed. A changed word touches one part, so two texts' likeness is their share of equal parts.

Terms are known by their hashes, and document frequencies are counted for SLOTS slots of these. So the
lexicon is a table of SLOTS bits however many documents and terms there are. It is part of the
expressions, which Spark evaluates where it reads the texts. Built from Spark's functions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

PARTS = 16
SLOTS = 1 << 18
LEAST_SHARE = 0.002
MOST_SHARE = 0.1
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def term_hashes(text: Column) -> Column:
    """Hashes of a text's distinct terms: runs of digits, letters and characters beyond ASCII, in lower case."""
    words = F.filter(F.split(F.lower(text), _SEPARATORS), lambda word: word != "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def lexicon(docs: DataFrame, text_col: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> Column:
    """The slots of terms that at least one share and at most another of all documents hold, 64 to a number."""
    slots = F.array_distinct(F.transform(term_hashes(F.col(text_col)), lambda term: term.bitwiseAND(SLOTS - 1)))
    texts = docs.count()
    held = docs.select(F.explode(slots).alias("slot")).groupBy("slot").count()
    within = held.where((F.col("count") >= max(2.0, least * texts)) & (F.col("count") <= most * texts))
    words = [0] * (SLOTS // 64)
    for row in within.groupBy(F.shiftright("slot", 6).cast("int").alias("word")).agg(
            F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).collect():
        words[row["word"]] = row["bits"]
    return F.expr(f"array({','.join(f'{word}L' if word > -1 << 63 else 'bigint(-9223372036854775808)' for word in words)})")


def parts(text: Column, lexicon: Column) -> Column:
    """One hash per part, null where the text has no term; a text without lexicon terms uses all its terms."""

    def known(term: Column) -> Column:
        slot = term.bitwiseAND(SLOTS - 1)
        return F.getbit(F.get(lexicon, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(63).cast("int")) == 1

    def placed(term: Column) -> Column:
        """The term's part (4 bits), the size of its smallest lexicon on a logarithmic scale (6), and 40 more bits."""
        part = F.shiftrightunsigned(term, 18).bitwiseAND(PARTS - 1)
        order = F.shiftrightunsigned(term, 22)
        size = F.floor(F.log2(order + 1))
        return F.shiftleft(part * 64 + size, 40) + order.bitwiseAND((1 << 40) - 1)

    def telling(terms: Column) -> Column:
        return of(F.filter(terms, known), lambda some: F.when(F.size(some) > 0, some).otherwise(terms))

    def first_lexicons(terms: Column) -> Column:
        """Part and size of the smallest lexicon that holds any of the sorted terms, per part."""
        return F.transform(F.filter(terms, lambda term, at: (at == 0) | (
            F.shiftright(F.get(terms, at - 1), 46) != F.shiftright(term, 46))), lambda term: F.shiftright(term, 40))

    def hashed(chosen: Column) -> Column:
        def part(number: Column) -> Column:
            own = F.filter(chosen, lambda term: F.shiftright(term, 46) == number)
            return F.when(F.size(own) > 0, F.xxhash64(own))

        return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), part)

    def of(value: Column, function) -> Column:
        """Apply a function to a value that is evaluated once."""
        return F.transform(F.array(value), function)[0]

    def smallest(terms: Column) -> Column:
        return of(first_lexicons(terms), lambda lexicons: F.filter(
            terms, lambda term: F.array_contains(lexicons, F.shiftright(term, 40))))

    in_order = F.sort_array(F.transform(of(term_hashes(text), telling), placed))
    return of(of(in_order, smallest), hashed)


def likeness(one: Column, other: Column) -> Column:
    """The share of equal parts among those that either has: 0 to 1, and 1 for two texts without terms."""
    equal = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same))
    either = F.size(F.filter(F.zip_with(one, other, lambda a, b: F.coalesce(a, b)), lambda part: part.isNotNull()))
    return F.when(either == 0, 1.0).otherwise(equal / either)


def as_text(fingerprint: Column) -> Column:
    """The parts as 8 hexadecimal digits each, or as many dashes."""
    digits = F.transform(fingerprint, lambda part: F.coalesce(F.lower(F.lpad(F.hex(part.bitwiseAND(0xFFFFFFFF)), 8, "0")),
                                                              F.lit("-" * 8)))
    return F.array_join(digits, "")


def with_next(ids: DataFrame, column: str) -> DataFrame:
    """Each id of the distinct ``ids`` with the next higher one, and the highest with the lowest: adds ``next``.

    Ids are sorted in parallel; a table with one row per partition links their ends.
    """
    placed = stored(ids.repartitionByRange(column).withColumn("part", F.spark_partition_id()), "ids-in-order")
    firsts = placed.groupBy("part").agg(F.min(column).alias("first"))
    lowest = F.first("first").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    links = firsts.select("part", F.coalesce(F.lead("first").over(Window.orderBy("part")), lowest).alias("after"))
    following = F.lead(column).over(Window.partitionBy("part").orderBy(column))
    return (placed.withColumn("next", following).join(F.broadcast(links), "part")
            .withColumn("next", F.coalesce("next", "after")).drop("part", "after"))


def with_edited_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id, text, ``next`` id, and ``edited``: its text with the last quarter from the next document.

    The last floor(n / 4) of n characters give way to the next document's first
    as many, or all that it has. Texts of rows that repeat an id follow each
    other's next id, and the lowest text counts as its beginning.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    changed = F.floor(F.char_length("text") / 4).cast("int")
    sizes = docs.groupBy(F.col(id_col).alias("id")).agg(F.max(F.floor(F.char_length(text_col) / 4)).alias("changed"))
    order = stored(with_next(sizes, "id"), "documents-in-order")
    wanted = order.select(F.col("next").alias("id"), F.col("id").alias("before"), F.coalesce("changed", F.lit(0)).cast("int").alias("wanted"))
    beginnings = texts.join(wanted, "id").select("before", F.expr("left(text, wanted)").alias("beginning"), F.col("id").alias("next"))
    beginnings = beginnings.groupBy(F.col("before").alias("id"), "next").agg(F.min("beginning").alias("beginning"))
    return texts.join(beginnings, "id").select(
        F.col("id").alias(id_col), F.col("text").alias(text_col), "next",
        F.concat(F.left("text", F.char_length("text") - changed), F.left("beginning", changed)).alias("edited"))


def fingerprint_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and fingerprint, by a lexicon made from all of them.

    Null and empty texts, and those without terms, have dashes only. Equal
    texts have equal fingerprints, repeated rows one each; other columns are
    ignored, and an empty table gives no rows.
    """
    return docs.select(id_col, as_text(parts(F.coalesce(text_col, F.lit("")), lexicon(docs, text_col))).alias("fingerprint"))
