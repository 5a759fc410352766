"""Jobs: operators wired to stored tables.

Every job takes a Spark session and the folder holding the raw ERP tables and
control tables (``erp_*``, ``audit_ledger``, ``error_event_log``), and
returns a DataFrame.  Jobs that change tables write into a fresh warehouse
folder under the session's shared root (see
:mod:`kiln.sources.warehouse`), seeded from that folder, so each call is
one load run against the state the folder describes.
"""
