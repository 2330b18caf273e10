"""Named jobs and reports over a folder of raw tables."""
