"""Reports and features built from each zone's raw day-ahead price readings."""
