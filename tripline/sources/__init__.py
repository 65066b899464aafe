"""Where data comes from: trip tables and files, fetched monthly files, named input tables."""
