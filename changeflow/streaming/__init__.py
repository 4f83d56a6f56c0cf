"""Continuous jobs: maintained joins in ``foreachBatch``, JSON change feeds, windowed counts."""
