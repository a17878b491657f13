"""Continuous versions of the loads, and alert streams.

All streams read landed feed files with their declared schema, keep a
checkpoint under the warehouse folder, and can be stopped and restarted;
``run_available`` processes what has landed and returns.
"""
