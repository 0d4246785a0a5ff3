"""Table- and stream-level operators: rules, delta staging, merges, enrichment, rendering, reports."""
