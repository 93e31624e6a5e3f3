"""Jobs that store their results.

Each takes a session, the folder with the sources and an output folder. Without an output folder it
writes to a new one in the shared scratch space. It returns what it stored, or the row counts of that.
"""
