"""Reading and writing: declared schemas, schema-checked scans, the run history and published versions."""
