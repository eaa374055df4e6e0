"""End-to-end runs that read the stored tables and write their next versions."""
