"""DataFrame-to-DataFrame operators of the load, quality and reporting jobs."""
