"""DataFrame -> DataFrame operators, general over any input."""
