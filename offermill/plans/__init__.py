"""The training dataset and the batch jobs that build, publish, backfill and reconcile it."""
