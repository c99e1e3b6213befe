"""Data I/O: input readers, scratch storage, persistent tables and sinks."""
