"""Examples of the sources and sinks."""
