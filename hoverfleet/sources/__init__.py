"""Reading and writing fleet tables, snapshots and the command log."""
