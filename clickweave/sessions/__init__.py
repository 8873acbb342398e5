"""Sessions and session days: facts, dimensions, traffic sources, channels and the session mart."""
