"""Sources and sinks: the recipe extract, landed CSV snapshots, CSV and JSON
files, and versioned document collections."""
