"""DataFrame -> DataFrame operators over landed and cleaned market data."""
