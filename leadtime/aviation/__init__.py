"""Pipeline steps for building a delay model from airport, flight and weather data."""
