"""The jobs and named queries of each subject area."""
