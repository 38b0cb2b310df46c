"""Models trained on subsequent price movements.

Spark aggregates the rows into statistics whose size depends on the label vocabulary or the number of
features, never on the number of bars. Only these aggregates are processed on a single node.
"""
