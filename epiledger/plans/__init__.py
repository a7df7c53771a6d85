"""End-to-end report pipelines, from input files or tables to published text output."""
