"""Sources and sinks: declared schemas, typed reads and the layered table store."""
