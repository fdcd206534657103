"""Resolve parent-child hierarchies of arbitrary depth to their root nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedesk.operators.frames import alias_columns, union_all
from ridedesk.operators.joins import lookup_join
from ridedesk.runtime.scratch import materialize_measuring

# Terminal states of a hierarchy traversal.
ROOTED = "rooted"
BROKEN = "broken"
CYCLE = "cycle"


def trace_roots(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return ``node``, ``state``, ``root`` and ``depth`` for each node (unique in ``edges``).

    A path is rooted if it ends at a node without a parent, broken if it ends at a node whose parent
    doesn't exist, and a cycle if it never terminates. Root and depth are null for cycles.

    Uses pointer jumping: each iteration advances every unresolved node to its ancestor's ancestor,
    so a chain of length d takes about log2(d) iterations, and only unresolved nodes are rewritten.
    Of the unresolved nodes on acyclic paths, the one nearest its root always resolves next, so once
    an iteration makes no progress, all remaining nodes lead into a cycle.
    """
    nodes = edges.select(*alias_columns(node=F.col(node_col), root=F.col(parent_col)))
    is_unresolved = F.col("state").isNull()
    paths, unresolved_count = materialize_measuring(
        _init_walks(nodes), F.count_if(is_unresolved)
    )
    resolved_dfs = []
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        previous_count = unresolved_count
        extended = _extend_walks(
            paths.where(is_unresolved), union_all([paths, *resolved_dfs])
        )
        resolved_dfs.append(paths.where(~is_unresolved))
        paths, unresolved_count = materialize_measuring(
            extended, F.count_if(is_unresolved)
        )

    roots = nodes.where(F.col("root").isNull()).select(
        "node", *alias_columns(root=F.col("node"), depth=F.lit(0), state=F.lit(ROOTED))
    )
    return union_all([roots, *resolved_dfs, paths]).select(
        "node",
        *alias_columns(
            state=F.coalesce("state", F.lit(CYCLE)),
            root=F.when(~is_unresolved, F.col("root")),
            depth=F.when(~is_unresolved, F.col("depth")),
        ),
    )


def _init_walks(nodes: DataFrame) -> DataFrame:
    """Initialize a path for each node that has a parent.

    ``root`` is the furthest node reached so far, and ``state`` is null while unresolved.
    """
    parents = nodes.select(
        *alias_columns(root=F.col("node"), parent_is_root=F.col("root").isNull())
    )
    is_orphan = F.col("parent_is_root").isNull()
    return lookup_join(nodes.where(F.col("root").isNotNull()), parents, "root").select(
        "node",
        *alias_columns(
            root=F.when(is_orphan, F.col("node")).otherwise(F.col("root")),
            depth=(~is_orphan).cast("long"),
            state=F.when(is_orphan, BROKEN).when(F.col("parent_is_root"), ROOTED),
        ),
    )


def _extend_walks(unresolved_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path by appending the path of its current ancestor."""
    ancestor_paths = all_paths.select(
        *alias_columns(
            root=F.col("node"), next_root=F.col("root"), next_depth=F.col("depth")
        ),
        "state",
    )
    return lookup_join(
        unresolved_paths.drop("state"), ancestor_paths, "root", "inner"
    ).select(
        "node",
        *alias_columns(
            root=F.col("next_root"), depth=F.col("depth") + F.col("next_depth")
        ),
        "state",
    )
