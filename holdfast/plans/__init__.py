"""Runnable jobs.

Every job takes a session and the folder of input tables and returns its result as a DataFrame. Jobs that
store something also take ``out_dir``. By default they write to a new folder inside the shared working
folder; given the ``out_dir`` of an earlier run they repeat or resume that run.
"""
