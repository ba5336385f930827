"""Writers: exactly-once batch outputs, the day-bucketed archive and topic publishing."""
