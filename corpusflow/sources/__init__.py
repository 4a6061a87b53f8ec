"""Sources and sinks: the scanned corpus, run-log files and corpus versions."""
