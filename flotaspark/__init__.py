"""flotaspark: fleet-monitoring analytics as Spark DataFrame jobs.

Route and dashboard reports, GPS message ingestion, first and last known
positions, trip durations, schedule conflict checks, role and permission
resolution, change-set application over the fleet tables, and Structured
Streaming jobs for live positions and route status.

Every operator takes DataFrames and returns DataFrames; nothing is collected
to the driver. ``flotaspark.jobs`` wraps the operators as jobs that read a
folder of Parquet tables.
"""

__version__ = "0.1.0"
