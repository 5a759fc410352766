"""DataFrame -> DataFrame operators of the audited load."""
