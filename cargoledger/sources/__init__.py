"""Reading the source tables: declared schemas, validated reads, the table bundle, loading with quarantine, shared storage."""
