"""Decision tree jobs and queries for the commute, app, wine and used car datasets."""
