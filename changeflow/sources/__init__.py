"""Readers: landed tables (batch and stream), change tables, message feeds of change envelopes."""
