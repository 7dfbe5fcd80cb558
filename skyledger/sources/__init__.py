"""Sources and sinks: Kafka topics, landing folders, the data lake, versioned tables and the quarantine."""
