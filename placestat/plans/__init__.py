"""Composed jobs: entry points over a table folder, loads, exports, storage."""
