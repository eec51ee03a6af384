"""Sources and sinks: landed tables, raw delivery files, delimited text output."""
