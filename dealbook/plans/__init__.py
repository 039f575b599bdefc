"""CRM jobs: each takes DataFrames (or a Spark session and a source folder) and returns a DataFrame."""
