"""Sources and sinks: landed CSV files, processed CSV, store snapshots, ledger."""
