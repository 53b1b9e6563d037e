"""Infer the structure of a JSON document, which no built-in Spark function fully supports.

``schema_of_variant`` comes close, but merges mixed array element types into a single type. This
module masks values in the JVM, so only the few distinct skeletons are traversed in Python.
"""

import json
import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollwright.functions.json_text import STRING_TOKEN, is_json

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH_NODE_SCHEMA = "path string, step string, depth int, types array<string>, place int, last_below int"

_NON_NUMBER = rf'{STRING_TOKEN}|[^"\d-]++'
# Applied in order: empty the string values, zero the floats, zero the integers guaranteed to fit
# in a bigint, and collapse consecutive identical flat objects into one.
_SKELETON_REPLACEMENTS = (
    (rf'({STRING_TOKEN}\s*+:)|(?=(")){STRING_TOKEN}|\s++', "$1$2$2"),
    (rf"\G((?:{_NON_NUMBER}|-?\d++(?![.eE]))*+)[-+.eE\d]++", r"$1\0.0"),
    (rf"\G((?:{_NON_NUMBER}|0\.0|-?\d{{19,}}+)*+)-?\d++", r"$1\0"),
    (rf'({STRING_TOKEN})|(\{{(?:{STRING_TOKEN}|[^"\[{{}}]++)*+\}})(?:,\2)*+', "$1$2"),
)
_TOKEN = re.compile(rf'(?:({STRING_TOKEN}):)?(""|[\[\]{{}}]|[^,\]}}]+)')
_TYPE_NAMES = {
    "{": "object",
    "[": "array",
    '""': "string",
    "0": "integer",
    "0.0": "number",
    "true": "boolean",
    "false": "boolean",
    "null": "null",
}
_PATHS_PER_BATCH = 1000


def skeleton(body: Column) -> Column:
    """Mask JSON values so that bodies with the same structure compare equal; null if malformed."""
    masked = body
    for pattern, replacement in _SKELETON_REPLACEMENTS:
        masked = F.regexp_replace(masked, pattern, replacement)
    return F.when(is_json(body), masked)


def explode_paths(df: DataFrame, scalars_only: bool = False) -> DataFrame:
    """Explode ``skeleton`` into one ``PATH_NODE_SCHEMA`` row per distinct path, at any depth.

    A ``path`` consists of ``.name`` and ``[]`` steps. In ``types``, a number that fits in a bigint
    is reported as "integer". ``place`` is the node's preorder index, so its descendants have
    indexes from ``place + 1`` through ``last_below``.
    """
    node_schema = StructType.fromDDL(PATH_NODE_SCHEMA)
    walk = partial(_walk_batches, scalars_only, pa.struct(to_arrow_schema(node_schema)))
    return df.mapInArrow(walk, StructType([*df.drop("skeleton").schema, *node_schema]))


class _PathNode:
    def __init__(self):
        self.types: set[str] = set()
        self.below: dict[str, _PathNode] = {}
        self.size = 1


def _walk_batches(
    scalars_only: bool, layout: pa.StructType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_records = (
            (row_index, record)
            for row_index, text in enumerate(batch["skeleton"])
            for record in _walk_preorder(_build_path_tree(text.as_py()), scalars_only)
        )
        for chunk in batched(indexed_records, _PATHS_PER_BATCH):
            row_indices, records = zip(*chunk)
            input_rows = batch.drop_columns("skeleton").take(list(row_indices))
            columns = [*input_rows.columns, *pa.array(records, layout).flatten()]
            yield pa.record_batch(columns, [*input_rows.column_names, *layout.names])


def _build_path_tree(text: str) -> _PathNode:
    """Merge a skeleton's values into a tree with one node per path, without recursion."""
    nodes = [_PathNode()]
    stack = nodes[:]
    for name, token in _TOKEN.findall(text):
        if token in "]}":
            stack.pop()
            continue
        if "\\" in name:
            name = f'"{json.loads(name)}"'.encode(errors="replace").decode()
        children = stack[-1].below
        step = f".{name[1:-1]}" if name else "[]"
        if step not in children:
            nodes.append(children.setdefault(step, _PathNode()))
        children[step].types.add(
            _TYPE_NAMES.get(token) or _infer_long_number_type(token)
        )
        if token in "[{":
            stack.append(children[step])
    for node in reversed(nodes):
        node.size += sum(child.size for child in node.below.values())
    return nodes[1]


def _infer_long_number_type(digits: str) -> str:
    return (
        "integer" if len(digits) <= 20 and -(2**63) <= int(digits) < 2**63 else "number"
    )


def _walk_preorder(root: _PathNode, scalars_only: bool) -> Iterator[tuple]:
    stack, node_index = [(root, "", "", 0)], 0
    while stack:
        node, path, step, depth = stack.pop()
        path += step
        if types := node.types - {"array", "object"} if scalars_only else node.types:
            yield path, step, depth, sorted(
                types
            ), node_index, node_index + node.size - 1
        stack += [(child, path, step, depth + 1) for step, child in node.below.items()]
        node_index += 1
