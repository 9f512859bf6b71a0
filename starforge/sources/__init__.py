"""Readers for raw files and sinks for tables."""

from starforge.sources.readers import (
    ingest_sas,
    scan_json_tree,
    stage_csv,
    stage_json,
    stage_json_paths,
)

__all__ = [
    "ingest_sas", 
    "scan_json_tree", 
    "stage_csv", "stage_json", "stage_json_paths", 
    
]
