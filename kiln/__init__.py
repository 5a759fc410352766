"""kiln: an audited warehouse loader built on Spark DataFrames.

Raw tables land with a change-data-capture (CDC) counter.  A load opens an
audit over the rows above the last audited mark, runs declared quality
screens over that window, logs each failure as an error event, closes the
audit with counts, stages the surviving rows with quality scores and keeps
slowly changing dimensions (types 0, 1 and 2) and a fiscal date dimension.
Constraint checks, metadata and column profiles run alongside.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions; jobs in :mod:`kiln.plans` wire them to stored tables.
"""

__version__ = "0.1.0"
