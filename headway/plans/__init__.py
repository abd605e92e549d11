"""End-to-end jobs. Each takes a Spark session and the folder of landed tables
and returns a DataFrame; jobs that persist results write under the session's
shared checkpoint folder."""
