"""End-to-end jobs and reports; each public `run_*` takes (spark, tables_dir)."""
