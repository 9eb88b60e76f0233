"""Reusable DataFrame operators: merges, version selection, bounded
broadcasts, distributed numbering, prefix scans, sketches and graph
components."""
