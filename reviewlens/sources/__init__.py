"""Reading export lines, splitting fields, ingest, report sinks."""
