"""Sources and sinks: stored tables, play-log lines and tab-separated text."""
