"""Tree ensembles of pyspark.ml as SQL expressions.

A fitted forest then scores structs inside arrays, in any projection, without
building vectors or leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel


def _node(node, fields: list[str], leaf: Callable) -> str:
    if node.subtreeDepth() == 0:
        return f"{float(leaf(node))!r}D"
    split = node.split()
    test = f"{fields[split.featureIndex()]} <= {split.threshold()!r}D"
    return f"if({test}, {_node(node.leftChild(), fields, leaf)}, {_node(node.rightChild(), fields, leaf)})"


def forest_probability(model: RandomForestClassificationModel, fields: list[str]) -> str:
    """Mean over the trees of the share of class 1 in the leaf."""
    trees = [_node(t._call_java("rootNode"), fields, lambda n: n.impurityStats().prob(1.0)) for t in model.trees]
    return f"(({' + '.join(trees)}) / {len(trees)})"


def boosted_probability(model: GBTClassificationModel, fields: list[str]) -> str:
    """Probability of class 1 by the weighted sum of the boosted trees."""
    trees = [f"{w!r}D * {_node(t._call_java('rootNode'), fields, lambda n: n.prediction())}"
             for t, w in zip(model.trees, model.treeWeights)]
    return f"(1 / (1 + exp(-2 * ({' + '.join(trees)}))))"
