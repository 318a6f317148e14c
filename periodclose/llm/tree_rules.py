"""Decision trees of Spark ML as rules: conjunctions of bounds on named values."""

from __future__ import annotations

import functools
import operator
import re
from collections.abc import Callable

from pyspark.sql import Column, functions as F

Rule = tuple[tuple[int, str, float], ...]  # feature number, "<=" or ">", bound
_CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")
_LEAF = re.compile(r"^( *)Predict: (\S+)$")


def tree_paths(description: str) -> tuple[list[Rule], list[tuple[Rule, float]]]:
    """From a tree model's ``toDebugString``: the path to each node, and the path to
    each leaf with its prediction."""
    nodes, leaves, path = [], [], {}
    for line in description.splitlines():
        if found := _CONDITION.match(line):
            depth = len(found[1])
            path = {k: v for k, v in path.items() if k < depth}
            path[depth] = (int(found[2]), found[3], float(found[4]))
            nodes.append(tuple(path.values()))
        elif found := _LEAF.match(line):
            leaves.append((tuple(v for k, v in path.items() if k < len(found[1])), float(found[2])))
    return nodes, leaves


def rule_column(rule: Rule, value: Callable[[int], Column]) -> Column:
    """Whether all bounds of a rule hold."""
    tests = [value(i) <= F.lit(bound) if sign == "<=" else value(i) > F.lit(bound) for i, sign, bound in rule]
    return functools.reduce(operator.and_, tests, F.lit(True))
