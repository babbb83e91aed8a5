"""voyagelog: clickstream and booking-journey analytics on Spark DataFrames.

Reads archived JSON message logs (one message per line), parses them against a
declared schema without failing on bad lines, and answers journey questions:
who booked, which paths users took, what a sample of users did, and how clean
and complete the archive is. Every job is a function from tables to a
DataFrame built from Spark's own operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
