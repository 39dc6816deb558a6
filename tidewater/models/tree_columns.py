"""Fitted decision trees as SQL expressions.

A tree becomes nested ``CASE WHEN`` conditions over the elements of a feature array.  Scoring is then an
ordinary projection: it sends no model to the tasks and needs no vector column, and the expression also
runs in any SQL engine that holds the same features.  Predictions equal the model's on every row.
"""

from __future__ import annotations

import re

_NODE = re.compile(r"\s*(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)|\s*Predict: (\S+)")


def trees_of(model) -> list:
    """The trees of a forest, or the model itself if it is a single tree."""
    return list(model.trees) if hasattr(model, "trees") else [model]


def tree_sql(tree, features: str = "features") -> str:
    """The prediction of a fitted tree on continuous features, as SQL over the array ``features``.

    A null feature counts like NaN: it is above every threshold.
    """
    # The model describes itself in order: a condition, all below it, the opposite condition, all below that.
    lines = iter(tree.toDebugString.splitlines()[1:])

    def node() -> str:
        index, _, threshold, prediction = _NODE.match(next(lines)).groups()
        if prediction is not None:
            return f"{prediction}D"
        low = node()
        next(lines)
        return f"CASE WHEN {features}[{index}] <= {threshold}D THEN {low} ELSE {node()} END"

    return node()
