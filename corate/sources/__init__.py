"""Sources and sinks: the rating tables, raw rating text files and CSV outputs."""
