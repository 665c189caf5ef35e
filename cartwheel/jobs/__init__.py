"""Job entry points: each takes a Spark session and the folder of source tables."""
