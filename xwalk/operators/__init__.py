"""DataFrame-to-DataFrame operators of the crosswalk store."""
