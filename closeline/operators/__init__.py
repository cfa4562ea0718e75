"""DataFrame -> DataFrame operators on the long price and return tables."""
