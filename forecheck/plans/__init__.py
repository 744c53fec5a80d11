"""Jobs: each reads the tables of a data folder and returns its result as a DataFrame.

Jobs that write (loads, partitioned tables, streams) write under a fresh run
folder in the session's checkpoint root and return what they wrote, read back.
"""
