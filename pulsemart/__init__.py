"""Product analytics for an app with a news feed and a messenger, on Spark.

From two event logs the library builds a daily mart, two morning reports and 15-minute alerts,
in batch and streaming modes. The README lists the jobs and explains how the packages fit together.
"""
