"""Similarity join of documents on word n-grams with banded MinHash signatures.

Each document's set of five-word shingles gets a MinHash signature, cut into
bands of one length. The length follows from the threshold and the wanted
probability of finding a pair at it. Documents that agree in a whole band are
candidates, which are then compared exactly.

Documents with the same shingles are one class and are compared once. Classes
that trees connect form candidate groups; each is compared pair by pair inside
tasks of bounded size (see :mod:`civicpanel.llm.links`), so neither copies nor
large groups of near copies are ever written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.links import connected_components, local_roots, with_block_pairs
from civicpanel.llm.shingles import mix, shingle_hashes
from civicpanel.storage import cut_lineage

SKETCH = "doc_id long, text_key long, node long, n_shingles long, prefixes array<long>"
LINKED = "node long, n_links long, root long"


def prefix_length(threshold: float, trees: int, longest: int, recall: float) -> int:
    """The longest shared prefix that finds pairs at ``threshold`` with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def ngram_jaccard_join(documents: DataFrame, threshold: float = 0.8, words: int = 5, trees: int = 32,
                       longest: int = 16, recall: float = 0.995, block_rows: int = 2048,
                       block_shingles: int = 2_000_000) -> DataFrame:
    """``(doc_id, class_id, n_links, text_class, kept)`` for every row of ``documents (doc_id, text)``.

    Two documents link where the Jaccard similarity of their shingles is at
    least ``threshold``. ``n_links`` counts the other documents linked
    directly, ``class_id`` is the smallest doc_id reachable over links,
    ``text_class`` the smallest with the same shingles; ``kept`` marks one row
    per class. Null and empty texts link with nothing. Rows that repeat a
    doc_id are documents of their own. Rows with a null doc_id are dropped.
    Other columns are ignored.
    """
    depth = prefix_length(threshold, trees, longest, recall)
    documents = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text",
                                                                     F.xxhash64("text").alias("text_key"))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame([(i, key, *_sketch(t, words, trees, depth))
                                for i, t, key in zip(pdf["doc_id"], pdf["text"], pdf["text_key"], strict=True)],
                               columns=["doc_id", "text_key", "node", "n_shingles", "prefixes"]).astype(
                                   {"node": "Int64"})

    sketches = cut_lineage(documents.mapInPandas(sketch, SKETCH))
    classes = cut_lineage(sketches.filter("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.count("*").alias("copies"),
        F.max("n_shingles").alias("n_shingles"), F.first("prefixes").alias("prefixes"))
        .withColumns({"text_class": F.col("first.doc_id"), "text_key": F.col("first.text_key")}).drop("first"))
    placed = classes.select("node", F.explode("prefixes").alias("prefix"))
    shared = placed.groupBy("prefix").agg(F.min("node").alias("head"), F.count("*").alias("n")).filter("n > 1")
    candidates = connected_components(
        placed.join(shared, "prefix").select(F.col("node").alias("a"), F.col("head").alias("b")))
    found = cut_lineage(_compare(documents, classes, candidates, threshold, words, block_rows, block_shingles))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    per_class = (classes.select("node", "text_class", "copies")
                 .join(found.groupBy("node").agg(F.sum("n_links").alias("others")), "node", "left")
                 .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    names = per_class.groupBy("component").agg(F.min("text_class").alias("class_id"))
    per_class = per_class.join(names, "component").select(
        "node", "text_class", "class_id",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = F.col("doc_id")
    return (sketches.select("doc_id", "node").join(per_class, "node", "left")
            .select("doc_id", F.coalesce("class_id", own).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("text_class", own).alias("text_class"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def _sketch(text: str | None, words: int, trees: int, depth: int) -> tuple[int | None, int, np.ndarray]:
    """Class number, number of shingles and one number per tree for the beginning of its stretch."""
    shingles = shingle_hashes(text, words)
    if not len(shingles):
        return None, 0, np.zeros(0, dtype=np.int64)
    node = mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0]
    seeds = mix(np.arange(1, trees * depth + 1, dtype=np.uint64))
    flips, factors = (seeds >> np.uint64(32)).astype(np.uint32), seeds.astype(np.uint32) | np.uint32(1)
    low = np.full(trees * depth, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    for at in range(0, len(short), 512):
        np.minimum(low, ((short[at:at + 512] ^ flips) * factors).min(axis=0), out=low)
    prefix = np.arange(1, trees + 1, dtype=np.uint64)
    for column in low.reshape(trees, depth).T:
        prefix = mix(prefix * np.uint64(0x9E3779B97F4A7C15) + column)
    return node, len(shingles), prefix.view(np.int64)


def _compare(documents: DataFrame, classes: DataFrame, candidates: DataFrame, threshold: float, words: int,
             block_rows: int, block_shingles: int) -> DataFrame:
    """Exact comparison within candidate groups, cut into blocks by rows and shingles."""
    members = (classes.select("node", F.col("text_class").alias("doc_id"), "text_key", "copies", "n_shingles")
               .join(candidates.withColumnRenamed("component", "candidate"), "node"))
    sizes = members.groupBy("candidate").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    blocks = F.greatest(F.ceil(F.col("n") / block_rows), F.ceil(F.col("s") / block_shingles)).cast("int")
    sizes = cut_lineage(sizes.select("candidate", "s", blocks.alias("blocks")))
    volume = sizes.filter("blocks = 1").agg(F.sum("s")).first()[0] or 0
    packs = max(1, -(-volume // (block_shingles // 4)))
    #: small groups share a task; a large one has its own tasks, one for each pair of blocks
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("candidate"), F.lit(packs))).otherwise(F.col("candidate"))
    members = (members.join(sizes.drop("s"), "candidate").withColumn("pack", pack)
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
               .drop("n_shingles"))
    texts = documents.join(members, ["doc_id", "text_key"]).drop("doc_id", "text_key")
    placed = with_block_pairs(texts, "block", "blocks")

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [_compare_group(part, threshold, words) for _, part in pdf.groupby("candidate")]
        return pd.concat(parts)

    return placed.groupBy("pack", "left_block", "right_block").applyInPandas(compare, LINKED)


def _compare_group(pdf: pd.DataFrame, threshold: float, words: int) -> pd.DataFrame:
    """Links between the blocks of a group, or inside its only block."""
    pdf = pdf.drop_duplicates("node")
    nodes, copies, block = pdf["node"].to_numpy(), pdf["copies"].to_numpy(), pdf["block"].to_numpy()
    sets = [shingle_hashes(t, words) for t in pdf["text"]]
    sizes = np.array([len(s) for s in sets])
    doc = np.repeat(np.arange(len(sets)), sizes)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = shared_counts(doc, column, len(sets))
    similar = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
    if pdf["left_block"].iat[0] != pdf["right_block"].iat[0]:
        similar &= block[:, None] != block[None, :]
    np.fill_diagonal(similar, False)
    links = similar @ copies
    a, b = np.nonzero(np.triu(similar))
    by_node = np.argsort(nodes)
    place = np.empty(len(nodes), dtype=np.int64)
    place[by_node] = np.arange(len(nodes))
    root = nodes[by_node][local_roots(len(nodes), place[a], place[b])][place]
    linked = links > 0
    return pd.DataFrame({"node": nodes[linked], "n_links": links[linked], "root": root[linked]})


def shared_counts(doc: np.ndarray, column: np.ndarray, n: int, frequent: int = 32) -> np.ndarray:
    """``n`` x ``n`` counts of the columns that two documents share.

    Columns of few documents are counted pair by pair, frequent ones by matrix
    products over a slice of columns at a time.
    """
    counts = np.zeros((n, n), dtype=np.float32)
    size = np.bincount(column)
    often = size[column] > frequent
    order = np.argsort(column[~often], kind="stable")
    c, d = column[~often][order], doc[~often][order]
    for step in range(1, min(frequent, len(c))):
        same = np.flatnonzero(c[step:] == c[:-step])
        if not len(same):
            break
        np.add.at(counts.reshape(-1), d[same] * n + d[same + step], 1)
    counts += counts.T
    d, (_, c) = doc[often], np.unique(column[often], return_inverse=True)
    order = np.argsort(c, kind="stable")
    c, d = c[order], d[order]
    width = 2048
    for at in range(0, int(c[-1]) + 1 if len(c) else 0, width):
        a, b = np.searchsorted(c, [at, at + width])
        part = np.zeros((n, width), dtype=np.float32)
        part[d[a:b], c[a:b] - at] = 1
        counts += part @ part.T
    return counts
