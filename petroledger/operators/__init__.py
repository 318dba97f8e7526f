"""DataFrame -> DataFrame operators of the fuel analytics engine."""
