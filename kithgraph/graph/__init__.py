"""Graph algorithms. Each iteration is a join and an aggregation, materialized to shared storage.

The algorithms take a :class:`~kithgraph.operators.neighbours.Neighbours` graph, so one instance can
be reused across them.
"""
