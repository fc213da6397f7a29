"""Reports. Most accept a ``StarSchema``, so they run on either a stored warehouse or the raw feeds."""
