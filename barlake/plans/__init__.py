"""Jobs: compositions of sources, operators and sinks that a scheduler runs."""
