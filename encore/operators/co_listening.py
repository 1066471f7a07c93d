"""Songs that the same people listen to.

Two songs' similarity is their number of shared listeners over the root of the
product of their listener counts. Counting shared listeners is a sparse matrix
product:

* Songs are dealt into a few blocks. A block gets the song lists of all listeners who have one of its songs,
  and counts for each of its songs how often others are in the lists of its listeners. Long tables have
  their lists cut into parts, so that a task holds a bounded number of list entries.
* A list as long as the catalogue would make nearly all songs partners. The few listeners with the longest
  lists are therefore marks on their songs, and two songs share as many of them as both have the mark of.

Songs that share marked listeners alone differ in nothing but their marks and listener counts, so
each combination of marks needs only its songs with the fewest listeners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .quality import with_global_position

LISTED_SONGS = 200  # a listener with more can be a mark
MARKS = 8  # at most; combinations of marks are compared with each other
BLOCK_SONGS = 1024  # at least, unless there are few songs
BLOCKS = 24  # at most
PART_ROWS = 1 << 24  # list entries that a task holds
_AT_ONCE = 1 << 22


def lists_by_block(listeners: DataFrame, blocks: int, parts: int) -> DataFrame:
    """Listeners' songs (songs: array of numbers), handed to each block of songs that they have a song of.

    A row holds those of many listeners: song and owner (the listener's place in this row) of
    the block's own songs, and length and partner, the lists one after another, cut to the songs of one part.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["songs"].map(len).to_numpy()
            for _, some in batch["songs"].groupby(np.cumsum(lengths) // _AT_ONCE):
                songs = np.concatenate(some.to_numpy())
                owner = np.repeat(np.arange(len(some)), some.map(len))
                for block in range(blocks):
                    own = songs % blocks == block
                    here = np.bincount(owner[own], minlength=len(some)) > 0
                    place = np.cumsum(here) - 1
                    for part in range(parts) if here.any() else ():
                        listed = here[owner] & (songs % parts == part)
                        length = np.bincount(place[owner[listed]], minlength=here.sum())
                        yield pd.DataFrame({"block": [block], "part": [part], "song": [songs[own]], "owner": [place[owner[own]]],
                                            "length": [length], "partner": [songs[listed]]})

    return listeners.mapInPandas(deal, "block int, part int, song array<int>, owner array<int>, length array<int>, partner array<int>")


def count_pairs(song: np.ndarray, owner: np.ndarray, length: np.ndarray, partner: np.ndarray,
                at_once: int = _AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Songs, partners, and in how many lists of the song's owners the partner is; each pair comes once."""
    order = np.argsort(song, kind="stable")
    song, owner = song[order].astype(np.int64), owner[order]
    start, n = np.cumsum(length) - length, length[owner].astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(n) // at_once)) + 1
    width = int(partner.max(initial=0)) + 1
    open_pairs, open_counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    for first, end in zip([0, *cuts], [*cuts, len(song)]):
        some = n[first:end]
        entry = np.arange(some.sum()) + np.repeat(start[owner[first:end]] - (np.cumsum(some) - some), some)
        pairs, counts = np.unique(np.repeat(song[first:end] * width, some) + partner[entry], return_counts=True)
        if len(open_pairs):
            pairs, place = np.unique(np.concatenate([open_pairs, pairs]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([open_counts, counts])).astype(np.int64)
        # The last song may go on in the next entries.
        done = np.searchsorted(pairs, song[end] * width) if end < len(song) else len(pairs)
        open_pairs, open_counts = pairs[done:], counts[done:]
        yield pairs[:done] // width, pairs[:done] % width, counts[:done]


def songs_with_shared_listeners(heard: DataFrame, k: int = 10, listed_songs: int = LISTED_SONGS,
                                block_songs: int = BLOCK_SONGS, part_rows: int = PART_ROWS) -> DataFrame:
    """Each song's ``k`` most similar songs: item_a, rank, item_b, shared, similarity.

    ``heard`` has a row per listener and song (user_id, item_id); repeated rows
    count once. Partners share at least two listeners; equally similar ones are ranked by id.
    """
    heard = stored(heard.select("user_id", "item_id").distinct(), "heard")
    counted = heard.groupBy("item_id").agg(F.count(F.lit(1)).alias("listeners")).where("listeners > 1")
    numbers = stored(with_global_position(counted, ["item_id"], "song"), "song-numbers")
    rows = stored(heard.join(numbers.select("item_id", "song"), "item_id").select("user_id", F.col("song").cast("int")), "numbered-songs")
    longest = (rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("songs")).where(F.col("songs") > listed_songs)
               .orderBy(F.desc("songs"), "user_id").limit(MARKS))
    marked = stored(with_global_position(longest.select("user_id"), ["user_id"], "mark"), "marked-listeners")
    marks = rows.join(F.broadcast(marked), "user_id").groupBy("song").agg(
        F.expr("bit_or(shiftleft(1, cast(mark - 1 as int)))").alias("marks"))
    songs = stored(numbers.join(marks, "song", "left").select(
        F.col("song").cast("int"), "item_id", "listeners", F.coalesce("marks", F.lit(0)).alias("marks")), "songs")
    listed = rows.join(F.broadcast(marked), "user_id", "left_anti")
    blocks = max(1, min(BLOCKS, -(-songs.count() // block_songs)))
    parts = max(1, -(-rows.count() // part_rows))

    lists = lists_by_block(listed.groupBy("user_id").agg(F.collect_list("song").alias("songs")).select("songs"), blocks, parts)
    own_block, own_part = F.col("song") % blocks, F.col("song") % parts
    described = songs.select("song", "listeners", "marks")
    described = described.select(own_block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "*").union(
        described.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), own_part.alias("part"), "*"))

    def best_partners(lists: pd.DataFrame, described: pd.DataFrame) -> pd.DataFrame:
        """The k best partners of the block's songs among those of the part; equal ones by number."""
        found = [pd.DataFrame({"song": [], "other": [], "shared": [], "listeners": []}, dtype=np.int64)]
        if len(lists):
            before = np.cumsum(lists["length"].map(len)) - lists["length"].map(len)
            owner = np.concatenate([places + first for places, first in zip(lists["owner"], before)])
            song, length, partner = (np.concatenate(lists[name].to_numpy()) for name in ("song", "length", "partner"))
            listeners, marks = np.zeros((2, described["song"].max() + 1), dtype=np.int64)
            listeners[described["song"]], marks[described["song"]] = described["listeners"], described["marks"]
            for one, other, shared in count_pairs(song, owner, length, partner):
                shared = shared + np.bitwise_count(marks[one] & marks[other])
                kept = (shared >= 2) & (one != other)
                one, other, shared = one[kept], other[kept], shared[kept]
                # A song's own count is the same for all its partners, so squared counts over the others' give their order.
                order = np.lexsort((other, -(shared ** 2).astype(np.longdouble) / listeners[other], one))
                one = one[order]
                best = np.arange(len(one)) - np.searchsorted(one, one) < k
                one, other, shared = one[best], other[order][best], shared[order][best]
                found.append(pd.DataFrame({"song": one, "other": other, "shared": shared, "listeners": listeners[other]}))
        return pd.concat(found)

    best = lists.groupBy("block", "part").cogroup(described.groupBy("block", "part")).applyInPandas(
        best_partners, "song int, other int, shared long, listeners long")

    # Whole part and remainder keep squared counts over listeners apart where one quotient would round them together.
    square = F.col("shared") * F.col("shared")
    by_similarity = [F.desc(F.expr("shared * shared div listeners")), F.desc(square % F.col("listeners") / F.col("listeners")), "other"]
    fewest = Window.partitionBy("marks").orderBy("listeners", "song")
    # One more than k, because a song isn't its own partner.
    firsts = stored(songs.where("marks <> 0").withColumn("place", F.row_number().over(fewest)).where(F.col("place") <= k + 1), "fewest-listeners")
    combined = (firsts.select("marks").distinct()
                .crossJoin(firsts.select(F.col("song").alias("other"), "listeners", F.col("marks").alias("others")))
                .withColumn("shared", F.expr("cast(bit_count(marks & others) as long)")).where("shared >= 2")
                .withColumn("place", F.row_number().over(Window.partitionBy("marks").orderBy(*by_similarity)))
                .where(F.col("place") <= k + 1).select("marks", "other", "shared", "listeners"))
    by_marks = songs.select("song", "marks").join(F.broadcast(combined), "marks").where("song <> other")
    # A pair found both ways has its whole count from the lists.
    pairs = best.union(by_marks.select("song", "other", "shared", "listeners")).repartition("song").groupBy("song", "other").agg(
        F.max("shared").alias("shared"), F.first("listeners").alias("listeners"))
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("song").orderBy(*by_similarity))).where(F.col("rank") <= k)
    one = songs.select("song", F.col("item_id").alias("item_a"), F.col("listeners").alias("own"))
    two = songs.select(F.col("song").alias("other"), F.col("item_id").alias("item_b"))
    return ranked.join(one, "song").join(two, "other").select(
        "item_a", "rank", "item_b", "shared",
        (F.col("shared") / F.sqrt(F.col("own").cast("double") * F.col("listeners"))).alias("similarity"))
