"""Random forest trained with Spark ML and scored as a native column expression."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    lit,
    split,
    transform,
    when,
)

from pricelake.storage.scratch import Scratch


class Node(NamedTuple):
    """Decision tree node. ``left`` and ``right`` index into the forest's node list; a leaf points to itself."""

    left: int
    right: int
    chance: float
    feature: int = 0
    threshold: float = 0.0


@dataclass(frozen=True)
class Forest:
    nodes: list[Node]
    roots: list[int]
    depth: int

    @classmethod
    def fit(cls, train_df: DataFrame, n_trees: int, depth: int) -> "Forest":
        """Train on a ``features`` array and a 0/1 ``label``. Only the trees are collected to the driver."""
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=0
        )
        model = classifier.fit(
            train_df.select("label", array_to_vector(col("features")).alias("features"))
        )
        with Scratch(train_df.sparkSession) as scratch:
            model.save(scratch.child("forest"))
            nodes_df = train_df.sparkSession.read.parquet(scratch.child("forest/data"))
            rows = sorted(
                nodes_df.select("treeID", "nodeData.*").collect(),
                key=lambda row: (row.treeID, row.id),
            )
        roots = [index for index, row in enumerate(rows) if row.id == 0]
        return cls(
            [_convert_saved_node(row, roots[row.treeID]) for row in rows], roots, depth
        )

    def probability(self, features: Column) -> Column:
        """Return the positive-class fraction of the leaf that ``features`` reaches, averaged over all trees."""
        left, right, node_prob, feature, threshold = map(
            _constant_array, zip(*self.nodes)
        )

        def mean_probability(values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return when(
                    values[feature[node]] <= threshold[node], left[node]
                ).otherwise(right[node])

            def add_tree_score(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + node_prob[
                        aggregate(array_repeat(lit(0), self.depth), root, descend)
                    ]
                )

            return aggregate(
                _constant_array(self.roots), lit(0.0), add_tree_score
            ) / len(self.roots)

        # Bind the features to a lambda argument so they are evaluated once instead of at every node.
        return transform(array(features), mean_probability)[0]


def _convert_saved_node(row: Row, root: int) -> Node:
    counts = row.impurityStats
    probability = sum(counts[1:]) / sum(counts) if sum(counts) else 0.5
    if row.leftChild < 0:
        return Node(root + row.id, root + row.id, probability)
    (threshold,) = row.split.leftCategoriesOrThreshold
    return Node(
        root + row.leftChild,
        root + row.rightChild,
        probability,
        row.split.featureIndex,
        threshold,
    )


def _constant_array(values: list) -> Column:
    """Encode a large numeric array as one expression that the optimizer constant-folds into a single literal."""
    element_type = "double" if isinstance(values[0], float) else "int"
    return split(lit(",".join(map(repr, values))), ",").cast(f"array<{element_type}>")
