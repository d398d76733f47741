"""Sources and sinks: topics, stored tables, logs and the relational database."""
