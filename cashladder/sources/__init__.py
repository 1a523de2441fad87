"""Readers of the raw inputs: feeds, saved pages, notice documents and workbooks."""
