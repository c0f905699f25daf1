"""Structured Streaming jobs over the appointment feed and visit documents.

Every job reads its input folder as a file stream, keeps its progress in the
checkpoint folder it is given, and writes each micro-batch's result to a
folder named after the batch id.  A batch replayed after a restart rewrites
its own folder with the same rows, so restarts never apply a batch twice to
different effect.  Readers combine the batch folders into the final table.
"""
