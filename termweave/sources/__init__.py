"""Sources and sinks: line tables, text files, parsers of feed, count, index
and stop-word lines, and the text writers."""
