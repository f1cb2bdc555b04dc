"""Sources and sinks: the record stream, stored tables, the topic writer and the database sink."""
