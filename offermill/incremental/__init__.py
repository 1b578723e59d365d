"""Tables updated incrementally by daily runs. Every run is idempotent and resumable."""
