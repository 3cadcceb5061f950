"""End-to-end pipelines that chain operators and write their results to an output directory."""
