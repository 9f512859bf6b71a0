"""Incremental loads over file streams."""
