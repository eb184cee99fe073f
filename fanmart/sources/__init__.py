"""Sources and sinks: raw table schemas, readers, staging and exports."""
