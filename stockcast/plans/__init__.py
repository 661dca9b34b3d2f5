"""Jobs that write data: the monthly run, its four stages, and updates to persisted tables."""
