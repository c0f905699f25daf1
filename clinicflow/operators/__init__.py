"""DataFrame-to-DataFrame operators of the clinic warehouse."""
