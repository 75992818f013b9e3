"""Sources and sinks: the message topic, the order table and landed order files."""
