"""Benchmark passages inside documents, found by the multi-pattern search of Wu and Manber.

The patterns are windows of ten successive words of the benchmark's items. A
table tells for every pair of neighbouring words how far the search may jump
ahead, as no window holds the pair any nearer to its end. Only where a window
may end are the windows with the same last pair looked up, and the words
themselves compared. Most of a clean document is passed in jumps of nine words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.batches import keep_text_batches_small
from civicpanel.operators.windows import join_on_keys
from civicpanel.storage import cut_lineage

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
FOUND = "n_words long, spans array<struct<first:int,end:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters A-Z in lower case and characters outside ASCII, in UTF-8."""
    return WORD.findall((text or "").encode().lower())


class WindowSearch:
    """Finds all windows of one length in a list of words."""

    def __init__(self, length: int, windows: Iterable[tuple[tuple[bytes, ...], str]]):
        self.length, self.block = length, min(2, length)
        self.farthest = length - self.block + 1
        self.jumps: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for window, item in windows:
            for end in range(self.block, length + 1):
                part = window[end - self.block:end]
                self.jumps[part] = min(self.jumps.get(part, self.farthest), length - end)
            self.buckets[window[-self.block:]][window].add(item)
        self.buckets = {last: dict(bucket) for last, bucket in self.buckets.items()}

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The first word of each occurrence and the items that hold the window there."""
        end = self.length
        while end <= len(words):
            last = tuple(words[end - self.block:end])
            jump = self.jumps.get(last, self.farthest)
            if jump:
                end += jump
                continue
            items = self.buckets[last].get(tuple(words[end - self.length:end]))
            if items:
                yield end - self.length, items
            end += 1


class PassageSearch:
    """Finds windows of several lengths; ``rows`` are pairs of an item and a window's words, split by spaces."""

    def __init__(self, rows: Iterable[tuple[str, str]]):
        by_length = defaultdict(list)
        known: dict[bytes, bytes] = {}
        for item, text in rows:
            window = tuple(known.setdefault(w, w) for w in text.encode().split(b" "))
            by_length[len(window)].append((window, item))
        self.searches = [WindowSearch(length, windows) for length, windows in by_length.items()]

    def spans_and_items(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[str]]:
        """Word ranges covered by windows, apart and in order, and the items they come from."""
        hits, items = [], {}
        for search in self.searches:
            for first, owners in search.find(words):
                hits.append((first, first + search.length))
                items[id(owners)] = owners
        spans: list[tuple[int, int]] = []
        for first, end in sorted(hits):
            if spans and first <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(end, spans[-1][1])
            else:
                spans.append((first, end))
        return spans, sorted(set().union(*items.values()))


def item_windows(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``(item_id string, window)``: every different window of each item; a shorter item is one window."""
    def cut(batches):
        for pdf in batches:
            rows = []
            for item, text in zip(pdf["item_id"], pdf["text"]):
                words = words_of(text)
                rows += [(item, b" ".join(words[at:at + length]).decode())
                         for at in range(max(1, len(words) - length + 1)) if words]
            yield pd.DataFrame(rows, columns=["item_id", "window"])

    named = benchmark.filter("item_id is not null and text is not null")
    return (named.select(F.col("item_id").cast("string").alias("item_id"), "text")
            .mapInPandas(cut, "item_id string, window string").distinct())


def find_passages(documents: DataFrame, benchmark: DataFrame, length: int = 10,
                  windows_at_once: int = 250_000) -> DataFrame:
    """``(doc_id, n_words, spans, items)``: where each document repeats the benchmark, and which items.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    and ``text``; other columns are ignored. ``spans`` are ranges of words,
    from ``first`` up to but not including ``end``; they may touch or overlap.
    ``items`` are the ids as text, in text order. Every row of ``documents``
    gives one row, repeated rows too; null and empty texts have no words.
    Items without an id or without words match nothing.

    Tasks hold at most about ``windows_at_once`` windows. A larger benchmark
    is dealt into parts of that size, the documents are searched for one part
    after another, and the findings are joined up.
    """
    keep_text_batches_small(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    windows = cut_lineage(item_windows(benchmark, length))
    parts = max(1, -(-windows.count() // windows_at_once))
    part = F.pmod(F.xxhash64("item_id", "window"), F.lit(parts))

    def passages(part_no: int) -> Column:
        return _passages("text", PassageSearch(map(tuple, windows.filter(part == part_no).collect())), documents)

    if parts == 1:
        return texts.select("doc_id", passages(0).alias("found")).select("doc_id", "found.*")
    keyed = texts.withColumn("text_hash", F.xxhash64("text"))
    hits = [keyed.select("doc_id", "text_hash", passages(p).alias("found")).filter("size(found.spans) > 0").distinct()
            for p in range(parts)]
    joined = (reduce(DataFrame.union, hits).groupBy("doc_id", "text_hash")
              .agg(F.array_sort(F.flatten(F.collect_list("found.spans"))).alias("spans"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items")))
    rows = keyed.select("doc_id", "text_hash", _passages("text", PassageSearch([]), documents)["n_words"].alias("n_words"))
    return (join_on_keys(rows, joined, ["doc_id", "text_hash"], "left")
            .select("doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"),
                    F.coalesce("items", F.array()).alias("items")))


def _passages(text: str, search: PassageSearch, table: DataFrame) -> Column:
    shared = table.sparkSession.sparkContext.broadcast(search)

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for words in map(words_of, texts):
            rows.append((len(words), *shared.value.spans_and_items(words)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return find(text)


def words_hit(spans: Column | str) -> Column:
    """How many words the ranges ``spans`` cover, each word counted once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(spans), start, lambda seen, span: F.struct(
        F.greatest(seen["end"], span["end"]).alias("end"),
        (seen["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["end"], span["first"]))).alias("n")))["n"]
