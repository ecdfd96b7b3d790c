"""Vectorised binary tree traversal for batches of rows."""

import numpy as np

# Sentinel ``feature`` value that marks a leaf node.
LEAF = -1
# Removing finished rows costs more than a traversal step, so compact only after this many steps.
_STEPS_PER_COMPACTION = 4


class TreeRouter:
    """Traverses trees stored in one record array. A row goes ``left`` if its ``feature`` is at most ``threshold``.

    Leaves and closed nodes (``is_open`` is false) point to themselves, so no termination check is needed between steps.
    """

    def __init__(self, nodes: np.ndarray, is_open: np.ndarray | bool = True):
        self._passable = (nodes["feature"] != LEAF) & is_open
        self._feature = np.where(self._passable, nodes["feature"], 0).astype(np.intp)
        self._threshold = np.ascontiguousarray(nodes["threshold"])
        children = [
            np.where(self._passable, nodes[side], np.arange(len(nodes)))
            for side in ("left", "right")
        ]
        self._children = np.column_stack(children).ravel()

    def descend(
        self, values: np.ndarray, row_indices: np.ndarray, start_nodes: np.ndarray
    ) -> np.ndarray:
        """Return the index of the leaf or closed node reached by each selected row of the matrix ``values``."""
        flat_values = np.ascontiguousarray(values).ravel()
        end_nodes = start_nodes.astype(np.intp)
        active = np.flatnonzero(self._passable[end_nodes])
        node_ids = end_nodes[active]
        row_offsets = row_indices[active] * values.shape[1]
        while len(active):
            for _ in range(_STEPS_PER_COMPACTION):
                node_ids = self._step(flat_values, row_offsets, node_ids)
            still_active = np.flatnonzero(self._passable[node_ids])
            if len(still_active) < len(active):
                end_nodes[active] = node_ids
                active = active[still_active]
                node_ids = node_ids[still_active]
                row_offsets = row_offsets[still_active]
        return end_nodes

    def _step(
        self, flat_values: np.ndarray, row_offsets: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        """Return each row's next node, overwriting ``node_ids``. Skips bounds checks because all indices are valid."""
        flat_indices = self._feature.take(node_ids, mode="wrap")
        flat_indices += row_offsets
        goes_right = flat_values.take(flat_indices, mode="wrap") > self._threshold.take(
            node_ids, mode="wrap"
        )
        node_ids += node_ids
        node_ids += goes_right
        return self._children.take(node_ids, mode="wrap", out=flat_indices)

    def leaves(self, values: np.ndarray, root: int = 0) -> np.ndarray:
        """Return the leaf index for every row of ``values`` in the tree starting at ``root``."""
        return self.descend(values, np.arange(len(values)), np.full(len(values), root))
