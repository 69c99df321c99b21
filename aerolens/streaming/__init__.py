"""Continuous jobs over the booking feed with Structured Streaming.

The feed arrives as landing files of booking lines (the ``booking_lines``
columns).  Every job reads them with :func:`read_landing_stream`, keeps its
progress in a checkpoint folder, and can be stopped and restarted at any
moment: Spark replays an unfinished micro-batch, and each batch's writes are
idempotent, so nothing is lost or applied twice.
"""
