"""Flight and weather models composed from the generic operators."""
