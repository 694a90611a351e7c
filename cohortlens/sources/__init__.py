"""Sources (CDM tables, annotation-tool CSV) and sinks (tables, note files)."""
