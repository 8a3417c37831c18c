"""Classification trees and forests: training, tuning, pruning, explanation and scoring.

Where to start:

- ``fitting`` trains the standard models, ``spec`` holds their hyperparameters, and ``forest`` is the fitted model API.
- ``grid_search`` and ``guided_search`` tune hyperparameters.
- ``node_tables``, ``pruning`` and ``importance`` operate on the node table of any tree.
- ``splits``, ``exact`` and ``screening`` implement exact split search with plain DataFrame operations.
- ``store`` persists fitted forests, and ``saved`` scores data with trees stored one per row.

The Spark jobs for binned trees are in ``binning``, ``growth``, ``levels`` and ``scoring``. The remaining
modules hold the task-side logic that processes a single batch or group. They share this terminology:

tree group
    Trees that are trained together and share their passes over the data. A very large tree spans several groups.
top tree (``crown``)
    The nodes of a tree group that have too many rows for one task. It is bounded in size and is broadcast.
subtree root
    A top-tree node with few enough rows for one task to grow the subtree below it.
parcel
    A set of subtrees grown by one task and stored as one row of a Spark table.
bundle
    The set of parcels that one task uses for scoring at a time.
"""
