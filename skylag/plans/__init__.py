"""End-to-end jobs.  Each job takes the Spark session and the folder of the
flight tables (plus job options) and returns a DataFrame."""
