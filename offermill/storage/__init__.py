"""Storage layer: shared scratch space, file sinks and incrementally updated tables."""
