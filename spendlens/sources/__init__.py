"""Sources and sinks: table folders, raw files, bronze landing, history snapshots, relational tables, exports."""
