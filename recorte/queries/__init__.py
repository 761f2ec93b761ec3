"""Named reports and jobs, each taking a Spark session and the source folder."""
