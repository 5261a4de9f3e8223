"""Source schemas, readers, writers and source profiling."""
