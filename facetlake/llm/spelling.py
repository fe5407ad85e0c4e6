"""Spelling variants: words one edit apart, found by walking a trie that is a distributed table.

Two words one edit apart agree before the edit or after it for at least half of either. So each word walks two
tries, one of the words as they are and one of the words backwards, and may leave its own path only
in its second half. A state of the walk is (word, position, node, edited); at each level the states are joined with the
edges of their nodes, those that don't fit die, and an edited state that ends with a word has found a neighbour.

Nodes are prefixes after which words go on differently. An edge holds all letters up to the next
node or to the end of a word, so a walk has as many levels as there are forks on its way, not letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetlake.llm.skew import join_unique
from facetlake.llm.words import mix, segment_hashes
from facetlake.session import stash

#: Letters of Latin-1, as far as words are made of them; only A-Z are lower-cased.
LETTERS = r"[a-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands after the last letter of a word, so that no word is the start of another.
END = "."
_BASE, _BACKWARD = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): how often each word of enough letters occurs in all texts, if often enough."""
    long = F.lit(f"{LETTERS}{{{least_letters},}}")
    words = docs.select(F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), long, 0)).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word, forwards and backwards: its prefixes of half its letters or more, hashed, and the letter after each."""
    for batch in batches:
        words = batch["word"].to_pylist()
        for backward in (False, True):
            text = "".join((w[::-1] if backward else w) + END for w in words)
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            sizes = np.array([len(w) for w in words], np.int64)
            starts = np.cumsum(sizes + 1) - sizes - 1
            shortest = (sizes - 1) // 2
            many = sizes - shortest + 1
            row = np.repeat(np.arange(len(words)), many)
            position = np.arange(len(row)) - np.repeat(np.cumsum(many) - many - shortest, many)
            ends = starts[row] + position
            nodes = segment_hashes(codes.astype(np.uint64) + np.uint64(1), starts[row], ends, _BASE)
            nodes = mix(nodes + _BACKWARD) if backward else nodes
            columns = [
                batch["id"].take(pa.array(row)),
                pa.array(np.full(len(row), backward)),
                pa.array(position.astype(np.int32)),
                pa.array(nodes.view(np.int64)),
                pa.array(codes[ends].astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "backward", "position", "node", "next"])


def trie_paths(words: DataFrame) -> DataFrame:
    """(word, n, backward, text, path) for stored ``words`` (id, word, n): the nodes that each word passes, by position."""
    prefixes = stash(words.select("id", "word").mapInArrow(_prefixes, "id long, backward boolean, position int, node long, next int"), "prefixes")
    forks = prefixes.groupBy("node").agg(F.min("next").alias("least"), F.max("next").alias("most")).where("least < most").select("node")
    passed = join_unique(prefixes.drop("next"), stash(forks, "forks"), "node")
    paths = passed.groupBy("id", "backward").agg(F.array_sort(F.collect_list(F.struct("position", "node"))).alias("path"))
    text = F.concat(F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")), F.lit(END))
    return words.join(paths, "id").select("word", "n", "backward", text.alias("text"), "path")


def trie_edges(paths: DataFrame) -> DataFrame:
    """(node, edges): for each node what follows it, as letters, the next node, or the word that ends there and its count.

    A node has an edge for each letter that can follow it, so the array is no longer than the alphabet. ``onward`` has the
    letters that can follow the next node, so that a walk that would end there need not go.
    """
    steps = paths.select("word", "n", "text", "path", F.posexplode("path").alias("at", "step"))
    after = F.get("path", F.col("at") + 1)
    last = after.isNull()
    until = F.coalesce(after["position"], F.length("text"))
    edges = steps.select(
        F.col("step.node").alias("node"),
        F.substring("text", F.col("step.position") + 1, until - F.col("step.position")).alias("letters"),
        after["node"].alias("to"),
        F.when(last, F.col("word")).alias("near"),
        F.when(last, F.col("n")).alias("near_n"),
    )
    edges = stash(edges.distinct(), "edges")
    onward = edges.groupBy(F.col("node").alias("to")).agg(F.array_join(F.collect_set(F.substring("letters", 1, 1)), "").alias("onward"))
    inner = edges.where("to is not null").join(onward, "to")
    known = inner.unionByName(edges.where("to is null").withColumn("onward", F.lit(None).cast("string")))
    return known.groupBy("node").agg(F.collect_list(F.struct("letters", "to", "near", "near_n", "onward")).alias("edges"))


def _advance(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one node further on, with ``near`` set where a word ends."""
    kept = ("word", "n", "backward", "text")

    def tail(text: str) -> Column:
        return F.substring(text, F.lit(2), F.length(text))

    moves = join_unique(states, edges, "node").select(*kept, "position", "edited", F.explode("edges").alias("edge"))
    # Parts of the texts are columns of their own, so that each is cut once and not for every test below.
    moves = moves.select(*kept, "edited", "edge", F.col("position").alias("at"), F.col("edge.letters").alias("letters"), F.substring("text", F.col("position") + 1, F.length("text")).alias("rest"))
    moves = moves.select("*", F.length("letters").alias("size"), tail("letters").alias("later_letters"), tail("rest").alias("later_rest"), F.startswith("rest", "letters").alias("follows"))

    def goes_on(position: Column) -> Column:
        """Whether the next node has an edge for the letter at ``position``, or the word and the edge end together."""
        ends = position == F.length("text")
        return F.when(F.col("edge.to").isNull(), ends).otherwise(~ends & F.contains("edge.onward", F.substring("text", position + 1, F.lit(1))))

    same = F.col("at") + F.col("size")
    edits = F.array(
        F.when(F.startswith("later_rest", "later_letters") & goes_on(same), same),  # another letter
        F.when(F.startswith("rest", "later_letters") & goes_on(same - 1), same - 1),  # one letter more
        F.when(F.startswith("later_rest", "letters") & goes_on(same + 1), same + 1),  # one letter less
    )
    alive = F.when(F.col("edited"), goes_on(same)).otherwise(F.col("edge.to").isNotNull())
    reached = F.when(F.col("follows"), F.when(alive, F.array(same))).when(~F.col("edited"), F.array_compact(edits))
    moves = moves.select(*kept, "edge", (F.col("edited") | ~F.col("follows")).alias("edited"), reached.alias("reached"))
    return moves.select(
        *kept, F.explode("reached").alias("position"), F.col("edge.to").alias("node"), "edited", F.col("edge.near").alias("near"), F.col("edge.near_n").alias("near_n")
    )


def one_edit_neighbours(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two words that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct words and their counts as ``word`` and ``n``. Each pair is given both ways round.
    """
    words = stash(words.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    paths = stash(trie_paths(words), "trie-paths")
    edges = stash(trie_edges(paths), "trie-edges")
    half = F.floor(F.length("word") / 2).cast("int")
    first = F.get(F.filter("path", lambda p: p["position"] >= half), 0)
    states = paths.select("word", "n", "backward", "text", first["position"].alias("position"), first["node"].alias("node"), F.lit(False).alias("edited"))
    states = stash(states.where("node is not null"), "trie-states")
    found = None
    while found is None or not states.isEmpty():
        level = stash(_advance(states, edges), "trie-states")
        near = level.where("near is not null")
        found = near if found is None else found.unionByName(near)
        states = level.where("node is not null").drop("near", "near_n")
    # Words that agree in the first half were found forwards already.
    agree = F.substring("word", F.lit(1), half) == F.substring("near", F.lit(1), half)
    exact = F.levenshtein("word", "near", 1) == 1  # nodes are told apart by hash
    return found.where((~F.col("backward") | ~agree) & exact).select("word", "n", "near", "near_n")


def _roots(links: DataFrame) -> DataFrame:
    """(word, root): where a chain of ``links`` (word, form) ends. Each round doubles the steps taken."""
    links = stash(links.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stash(join_unique(links, onward, "root", "left"), "forms")
        if moved.where("further is not null").isEmpty():
            return links
        links = moved.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: float = 2) -> DataFrame:
    """Every word with the more usual spelling that it is probably a variant of.

    ``docs`` has a ``text``; other columns are left out, and a null text has no words. Words are runs of Latin
    letters with A-Z lower-cased, of ``least_letters`` or more, that occur ``least_count`` times or more in all. Returns
    word, n, n_near (words one edit away), form and form_n (the most frequent of these, the first in order
    of code points among equals, if it is at least ``ratio`` times as frequent; else null) and root, where following
    forms ends: the word itself if it has none.
    """
    words = stash(count_words(docs, least_letters, least_count), "vocabulary")
    near = one_edit_neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best_n = -F.col("best.less")
    usual = best_n >= ratio * F.col("n")
    named = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, best_n).alias("form_n"),
    )
    named = stash(named, "spellings")
    roots = _roots(named.where("form is not null"))
    return named.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
