"""Data sources and sinks: extracts, landing files, databases, the data lake and the SQL catalog."""
