"""The main text of web pages by boosted trees over page elements.

Every element is described by its text density, its names, its depth and how
it compares with its neighbours. Boosted trees give the probability that it
belongs to the main text. The choice is then made for whole subtrees at once:
what lies inside a dropped element is dropped too, and of all choices that
respect this the likeliest one wins. A short paragraph therefore stays in its article
and a long comment goes with its thread.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm.dom import PageTree, node_features
from civicpanel.llm.layouts import labelled_pages

Tree = tuple  # (feature, threshold, left, right) or (value,)


class MainTextModel:
    """Boosted trees as nested tuples, light enough to send to every task."""

    def __init__(self, trees: list[tuple[float, Tree]]):
        self.trees = trees

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        for weight, tree in self.trees:
            todo = [(tree, np.arange(len(features)))]
            while todo:
                node, rows = todo.pop()
                if len(node) == 1:
                    total[rows] += weight * node[0]
                elif len(rows):
                    left = features[rows, node[0]] <= node[1]
                    todo += [(node[2], rows[left]), (node[3], rows[~left])]
        return 2 * total

    def texts(self, pages: list[str | None], at_once: int = 200) -> list[str]:
        """Main text of each page: its blocks with single spaces, joined by an empty line."""
        out: list[str] = []
        for at in range(0, len(pages), at_once):
            trees = [PageTree(p or "") for p in pages[at:at + at_once]]
            odds, start = self.log_odds(node_features(trees)), 0
            for tree in trees:
                out.append(_main_text(tree, odds[start:start + len(tree.tags)].tolist()))
                start += len(tree.tags)
        return out


def _main_text(tree: PageTree, odds: list[float]) -> str:
    """Decide on subtrees from the leaves up, then read off the kept blocks."""
    n, parents = len(odds), tree.parents
    gain = [0.0] * n  # of keeping an element with its best choice below, over dropping it whole
    for node in range(n - 1, 0, -1):
        gain[node] += odds[node]
        if gain[node] > 0 and parents[node] >= 0:
            gain[parents[node]] += gain[node]
    kept = [True] * n
    for node in range(1, n):
        kept[node] = kept[parents[node]] and (gain[node] > 0 or tree.tags[node] == "body")
    blocks: dict[int, list[str]] = {}
    for node, block, text in tree.pieces:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(t for parts in blocks.values() if (t := " ".join("".join(parts).split())))


def fit_main_text_model(spark: SparkSession, pages: int = 400, trees: int = 10, depth: int = 4) -> MainTextModel:
    """Learn from ``pages`` constructed pages, a fixed number whatever the tables hold."""
    built = [PageTree(p) for p in labelled_pages(pages)]
    labels = np.concatenate([_belongs(t) for t in built])
    features = node_features(built)
    rows = list(zip(features.tolist(), labels.tolist(), strict=True))
    data = spark.createDataFrame(rows, "features array<double>, label double").coalesce(2).select(
        array_to_vector("features").alias("features"), "label")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1, minInstancesPerNode=5).fit(data)
    return MainTextModel([(w, _plain(t._call_java("rootNode"))) for w, t in
                          zip(model.treeWeights, model.trees, strict=True)])


def _belongs(tree: PageTree) -> np.ndarray:
    """1 for elements in the main text or around part of it."""
    label = np.zeros(len(tree.tags))
    for node, keep in enumerate(tree.keeps):
        if keep:
            label[node:tree.ends[node]] = 1
            while node > 0:
                node = tree.parents[node]
                label[node] = 1
    return label


def _plain(node) -> Tree:
    if node.subtreeDepth() == 0:
        return (node.prediction(),)
    split = node.split()
    return split.featureIndex(), split.threshold(), _plain(node.leftChild()), _plain(node.rightChild())


def main_text(html: Column | str, model: MainTextModel) -> Column:
    """Main text of a page; empty for null, empty and text-free pages."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series(model.texts(list(pages)), dtype=object)
    return extract(html)
