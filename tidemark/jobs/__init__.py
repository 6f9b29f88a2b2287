"""Entry points: each job takes a Spark session and the folder of raw tables."""
