"""Link documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

Exact, and without pairs of documents as rows:

1. Equal sets are one class, represented by its lowest document id.
2. Shingles have one order for all sets, common ones last. Two sets that are
   similar enough share a shingle within the first fifth of each. Every such
   shingle has a list of the sets that start with it.
3. All sets of a list meet at the list's lowest id, the leader. Sets that share
   several lists with the same leader meet once, with the lowest position at which they do.
4. These lists are in order of size and position, and skipped in blocks that hold
   no similar sets by these two. Bitmaps rule out most other pairs. The texts of the sets that
   are left are read again.
5. What a set has in common with the others there follows from the answers of the
   closest set that has them already, corrected by the few shingles in which the two differ.
6. Two sets that meet at several leaders count at the lowest one only. Tasks return
   each set's number of links and one edge to the lowest set that it is connected with there.

Large meetings are dealt into blocks, and every two blocks meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import run_folder, stored
from .components import link_labels
from .texts import id_and_text
from .words import WordCache, kept_for_tasks

WORDS = 5
SLOTS = 1 << 20  # counters that estimate how common a shingle is
_CHUNK = 1 << 14
BITMAP_WORDS = 8  # of 64 bits, at least; twice as many bits as a set has shingles
BLOCK = 2048  # sets
LIST_BLOCK = 64  # sets that are skipped together
_ENTRIES = 1 << 20  # of lists, read at once

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z in lower case.

    Words are separated by ASCII white space. A text with fewer words is one
    shingle, a text without any has none.
    """
    hashes = kept_for_tasks("word hashes", lambda: WordCache(xxhash.xxh3_64_intdigest))
    found = np.array([hashes[word] for word in text.encode().lower().split()], dtype=np.uint64)
    if not len(found):
        return found
    count = max(1, len(found) - words + 1)
    mixed = np.zeros(count, dtype=np.uint64)
    for start in range(min(words, len(found))):
        mixed = (mixed ^ found[start:start + count]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def similar(common, size_a, size_b):
    """Whether sets of these sizes with so many common elements have a Jaccard similarity of at least 0.8."""
    return 9 * common >= 4 * (size_a + size_b)


def bitmap(tokens: np.ndarray, words: int | None = None) -> np.ndarray:
    """For each of 64 x ``words`` buckets, whether it holds an odd number of the tokens.

    Two sets differ in at least as many elements as their bitmaps do in bits.
    The number of words is a power of two that suits the set's size; combining
    a bitmap's halves gives the bitmap of half the words.
    """
    words = words or max(BITMAP_WORDS, 1 << max(0, len(tokens) // 32).bit_length())
    bits = np.bincount((tokens >> np.uint64(40)).astype(np.int64) % (64 * words), minlength=64 * words)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.uint64)


def differing_bits(bitmaps: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each pair of positions, in how many bits the bitmaps differ, the larger one folded to the smaller one's size."""
    widths = np.array([len(b) for b in bitmaps])
    result = np.zeros(len(first), dtype=np.int64)
    narrow = np.minimum(widths[first], widths[second])
    for width in np.unique(narrow):
        table = np.zeros((len(bitmaps), width), dtype=np.uint64)
        for row in np.flatnonzero(widths >= width):
            table[row] = np.bitwise_xor.reduce(bitmaps[row].reshape(-1, width), axis=0)
        pairs = np.flatnonzero(narrow == width)
        for part in np.array_split(pairs, 1 + len(pairs) * width // (1 << 21)):
            result[part] = np.bitwise_count(table[first[part]] ^ table[second[part]]).sum(axis=1, dtype=np.int64)
    return result


def count_slots(frame: DataFrame, slots_of: Callable[[pd.DataFrame], Iterator[np.ndarray]]) -> np.ndarray:
    """How often each of SLOTS counters is named; tasks exchange and return only their counters."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SLOTS, dtype=np.uint32)
        for batch in batches:
            for slots in slots_of(batch):
                np.add.at(counts, slots, 1)
        parts = counts.reshape(-1, _CHUNK)
        yield pd.DataFrame({"part": np.arange(len(parts)), "counts": [part.tobytes() for part in parts]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        yield pd.DataFrame({"part": list(sums), "counts": [total.tobytes() for total in sums.values()]})

    total = np.zeros((SLOTS // _CHUNK, _CHUNK), dtype=np.uint64)
    for row in (frame.mapInPandas(count, "part int, counts binary").repartition("part")
                .mapInPandas(add, "part int, counts binary").collect()):
        total[row["part"]] = np.frombuffer(row["counts"], np.uint64)
    return total.ravel()


def common_slots(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents' shingles fall to each counter, 0 where no common shingle stands out."""
    total = count_slots(docs.select("text"), lambda batch: (shingles(text, words) % np.uint64(SLOTS) for text in batch["text"]))
    usual = float(np.median(total))
    return np.where(total > usual + 6 * np.sqrt(usual) + 6, total, 0)


def only_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id may be among ``ids``: few others pass while these are fewer than SLOTS.

    A table of fixed size finds them where they are read, so that the join that follows moves little.
    """
    def slots(numbers: pd.Series) -> np.ndarray:
        return (numbers.to_numpy().astype(np.uint64) * _MIX >> np.uint64(44)).astype(np.int64)

    shared = docs.sparkSession.sparkContext.broadcast(count_slots(ids.select("id"), lambda batch: [slots(batch["id"])]) > 0)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[shared.value[slots(batch["id"])]]

    return docs.mapInPandas(keep, docs.schema)


def document_sets(docs: DataFrame, slots: np.ndarray, words: int) -> DataFrame:
    """Per document: id, size, digest of its set, its first shingles in the common order, and bitmap."""
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = shingles(text, words)
                order = np.lexsort((tokens, common[tokens % np.uint64(SLOTS)]))
                first = tokens[order[:len(tokens) - (4 * len(tokens) + 4) // 5 + 1]]
                rows.append((len(tokens), hashlib.md5(tokens.tobytes()).digest(), first.tobytes(),
                             bitmap(tokens).tobytes()))
            described = pd.DataFrame(rows, columns=["size", "digest", "first", "bitmap"])
            yield pd.concat([batch[["id"]].reset_index(drop=True), described], axis=1)

    return docs.mapInPandas(describe, "id long, size long, digest binary, first binary, bitmap binary")


def meetings(classes: DataFrame) -> DataFrame:
    """Which sets meet at which leader: id, leader, and the lowest position at which they do.

    A shingle's leader is stored before the sets are joined with it, so that the many sets that share a
    passage can be split among tasks.
    """

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [np.frombuffer(first, np.int64) for first in batch["first"]]
            yield pd.DataFrame({"shingle": np.concatenate([np.empty(0, np.int64), *tokens]),
                                "id": np.repeat(batch["id"].to_numpy(), [len(x) for x in tokens]),
                                "position": np.concatenate([np.empty(0, np.int64), *[np.arange(len(x)) for x in tokens]])})

    listed = classes.select("id", "first").mapInPandas(lists, "shingle long, id long, position int")
    leaders = stored(listed.groupBy("shingle").agg(F.min("id").alias("leader"), F.count("*").alias("sets"))
                     .where("sets > 1").drop("sets"), "lists")
    return listed.join(leaders, "shingle").groupBy("id", "leader").agg(F.min("position").alias("position"))


def in_blocks(members: DataFrame, folder: str) -> DataFrame:
    """Deal each leader's members into blocks, and repeat them so that every two blocks meet.

    Adds block (a member's own) and the meeting's low and high block.
    """
    spark = members.sparkSession
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    members.groupBy("leader").count().where(f"count > {BLOCK}").write.parquet(f"{folder}/large")
    large = spark.read.parquet(f"{folder}/large").select("leader", F.expr(f"cast(ceil(count / {BLOCK}) as int)").alias("blocks"))
    dealt = members.join(large, "leader", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    return (dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other", "blocks"))


def at_each_meeting(dealt: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                    rows: int) -> DataFrame:
    """Apply ``function`` to the members of each meeting; small meetings share a task's call of about ``rows`` rows."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["leader", "low", "high"], ignore_index=True)
        keys = group[["leader", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        return pd.concat([function(group.iloc[a:b]) for a, b in zip(starts, [*starts[1:], len(group)])])

    calls = max(1, -(-dealt.count() // rows))
    call = F.pmod(F.xxhash64("leader", "low", "high"), F.lit(calls))
    return dealt.groupBy(call.alias("call")).applyInPandas(run, schema)


def possible_partners(sizes: np.ndarray, positions: np.ndarray, bitmaps: list[np.ndarray]) -> np.ndarray:
    """Which sets may be similar to another one of a list.

    The list is in order of size, in steps of a tenth, then of position. What two sets have in common
    starts at their positions, so a block of late positions is skipped as a whole for most others.
    """
    step = np.floor(np.log(sizes) / np.log(1.1))
    order = np.lexsort((positions, step))
    step, sizes, reach, bitmaps = step[order], sizes[order], (sizes - positions)[order], [bitmaps[i] for i in order]
    starts = np.flatnonzero((np.arange(len(order)) - np.searchsorted(step, step)) % LIST_BLOCK == 0)
    stops = np.r_[starts[1:], len(order)]
    smallest, farthest = np.minimum.reduceat(sizes, starts), np.maximum.reduceat(reach, starts)
    found = np.zeros(len(order), dtype=bool)
    for block, (start, stop) in enumerate(zip(starts, stops)):
        open_blocks = block + np.flatnonzero(similar(np.minimum(farthest[block], farthest[block:]), smallest[block], smallest[block:]))
        if not len(open_blocks):
            continue
        a = np.arange(start, stop)[:, None]
        b = np.concatenate([np.arange(starts[i], stops[i]) for i in open_blocks])[None]
        i, j = np.nonzero(similar(np.minimum(reach[a], reach[b]), sizes[a], sizes[b]) & (a < b))
        i, j = a[i, 0], b[0, j]
        if len(i):
            near = 9 * differing_bits(bitmaps, i, j) <= sizes[i] + sizes[j]
            found[i[near]] = found[j[near]] = True
    return order[found]


def membership_bits(members: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """A column of bits for each of ``count`` members, one per group; groups are numbered from 0 and name a member once."""
    bits = np.zeros((int(groups.max(initial=-1)) // 64 + 1, count), dtype=np.uint64)
    np.add.at(bits, (groups // 64, members), np.uint64(1) << (groups % 64).astype(np.uint64))
    return bits


def shared_groups(bits: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many groups the members of each pair have in common."""
    shared = np.zeros(len(first), dtype=np.int64)
    for word in bits:
        shared += np.bitwise_count(word[first] & word[second])
    return shared


def common_elements(sets: list[np.ndarray]) -> tuple[np.ndarray, int]:
    """How many elements every two different sets have in common, and how many list entries were read for it.

    Each element has a list of the sets that hold it. The next set is always the one closest to
    a finished set. It takes over that set's answers, and only the lists of elements that one of
    the two lacks are read to correct them. A set unlike all finished ones starts from the empty set.
    """
    count = len(sets)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    element, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    shared = lengths[element] > 1
    owner, element = owner[shared], element[shared]
    lists = owner[np.argsort(element, kind="stable")]
    lengths = np.where(lengths > 1, lengths, 0)
    starts = np.cumsum(lengths) - lengths
    sizes = np.bincount(owner, minlength=count)
    held = [*np.split(element, np.cumsum(sizes)[:-1]), element[:0]]

    def holders(elements: np.ndarray) -> np.ndarray:
        """How many of these elements each set has."""
        total = np.zeros(count, dtype=np.int64)
        for part in np.array_split(elements, 1 + int(lengths[elements].sum()) // _ENTRIES):
            long = lengths[part]
            entries = np.repeat(starts[part] - np.cumsum(long) + long, long) + np.arange(long.sum())
            total += np.bincount(lists[entries], minlength=count)
        return total

    common = np.zeros((count + 1, count), dtype=np.int32)  # the last row is the empty set's
    closest, apart = np.full(count, count), sizes.copy()
    waiting = np.ones(count, dtype=bool)
    differs = np.zeros(len(lengths), dtype=np.int8)
    read = 0
    for _ in range(count):
        at = int(np.argmin(np.where(waiting, apart, np.iinfo(np.int64).max)))
        own, known = held[at], held[closest[at]]
        differs[own] += 1
        differs[known] -= 1
        more, fewer = own[differs[own] > 0], known[differs[known] < 0]
        differs[own] = differs[known] = 0
        common[at] = common[closest[at]] + holders(more) - holders(fewer)
        read += int(lengths[more].sum() + lengths[fewer].sum())
        waiting[at] = False
        distance = sizes + sizes[at] - 2 * common[at]
        closer = distance < apart
        closest[closer], apart[closer] = at, distance[closer]
    return common[:count], read


def similar_pairs(sets: list[np.ndarray], elsewhere: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all similar pairs, the lower one first, but for pairs that share a group in ``elsewhere``."""
    sizes = np.array([len(s) for s in sets])
    common = common_elements(sets)[0]
    for start in range(0, len(sets), 256):
        part = slice(start, start + 256)
        i, j = np.nonzero(np.triu(similar(common[part], sizes[part, None], sizes[None]), start + 1))
        i += start
        here = shared_groups(elsewhere, i, j) == 0
        yield i[here], j[here]


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """Per document: id, n_shingles, component_id, the lowest id that chains of similar documents reach,
    and n_links, the number of others that are similar to it.

    Ids are integers and not null. A text of fewer than ``words`` words is one
    shingle. Null texts and those without words have no shingles and are alone.
    Rows that repeat an id and text come back as often, and link with each
    other; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "set-join")
    texts = id_and_text(docs, id_col, text_col).select(F.col(id_col).cast("long").alias("id"), "text")
    document_sets(texts, common_slots(texts, words), words).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    (sets.where("size > 0").groupBy("digest")
     .agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("first").alias("first"),
          F.first("bitmap").alias("bitmap"), F.count("*").alias("copies")).write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    def possible(group: pd.DataFrame) -> pd.DataFrame:
        bitmaps = [np.frombuffer(bits, np.uint64) for bits in group["bitmap"]]
        return group[["id", "leader", "copies"]].iloc[
            possible_partners(group["size"].to_numpy(), group["position"].to_numpy(), bitmaps)]

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id").sort_values("id", ignore_index=True)
        ids, copies, low, high = (group[c].to_numpy() for c in ("id", "copies", "low", "high"))
        # Pairs that also meet at an earlier leader count there, and those of one block where it meets itself.
        member = np.repeat(np.arange(len(ids)), group["earlier"].map(len))
        leaders, number = np.unique(np.concatenate([np.empty(0, np.int64), *group["earlier"]]), return_inverse=True)
        if low[0] != high[0]:
            member = np.concatenate([member, np.arange(len(ids))])
            number = np.concatenate([number, len(leaders) + (group["block"].to_numpy() == high)])
        links, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for i, j in similar_pairs([shingles(text, words) for text in group["text"]],
                                  membership_bits(member, number, len(ids))):
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            labels = link_labels(labels, i, j)
        return pd.DataFrame({"id": ids, "links": links, "lowest": ids[labels]})[links > 0]

    met = in_blocks(meetings(classes).join(classes.select("id", "size", "bitmap", "copies"), "id"), f"{folder}/met")
    near = at_each_meeting(met, possible, "id long, leader long, copies long", 2 * BLOCK).distinct()
    near.write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    leaders = near.groupBy("id").agg(F.first("copies").alias("copies"), F.collect_list("leader").alias("leaders"))
    members = (leaders.join(only_ids(texts, near), "id").withColumn("leader", F.explode("leaders"))
               .withColumn("earlier", F.expr("filter(leaders, x -> x < leader)")).drop("leaders"))
    at_each_meeting(in_blocks(members, f"{folder}/texts"), link, "id long, links long, lowest long",
                    BLOCK // 4).write.parquet(f"{folder}/linked")
    linked = spark.read.parquet(f"{folder}/linked")
    edges = linked.where("id <> lowest").select(F.col("id").alias("a"), F.col("lowest").alias("b"))
    connected_components(edges).write.parquet(f"{folder}/components")
    components = spark.read.parquet(f"{folder}/components").withColumnRenamed("node", "id")
    (classes.select("digest", "id", "copies").join(components, "id", "left")
     .join(linked.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
     .select("digest", F.coalesce("component", "id").alias("component"),
             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")).write.parquet(f"{folder}/labelled"))
    labelled = spark.read.parquet(f"{folder}/labelled")
    return sets.select("id", "size", "digest").join(labelled, "digest", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"), F.coalesce("links", F.lit(0)).alias("n_links"))
