"""Whole jobs built from the operators: runs, replays, month-by-month loads, ready-made jobs."""
