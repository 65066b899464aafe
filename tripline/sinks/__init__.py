"""Where results go: published files, bucket exports and the warehouse table."""
