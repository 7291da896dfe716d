"""Bulk application of ordered business commands to the fleet state.

A command log is applied as if its rows ran one at a time in ascending ``seq``. All commands are judged at once, by
facts as they were at each one's place in the log, and again until no verdict changes.
"""
