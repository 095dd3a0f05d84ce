"""DataFrame -> DataFrame operators of the bar warehouse."""
