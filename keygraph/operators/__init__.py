"""DataFrame-to-DataFrame operators of the keyword job."""
