"""Column functions for registry values; all of them run in the JVM.

Each takes a column name or SQL expression and returns a Column. They are defined as SQL strings because
a cleaning plan contains hundreds of operations, and each Column API operation is a round trip to the JVM.
"""
