"""Structured Streaming jobs over the detection message bus.

Sources are file streams with a declared schema. Every sink is a ``foreachBatch`` writer that
replaces the partition of its own batch id, so a batch replayed after a failure or restart
overwrites what it wrote before: with the checkpoint, the landed tables hold each row exactly once.
"""
