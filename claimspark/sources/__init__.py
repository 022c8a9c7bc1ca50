"""Sources and sinks: paginated API responses, CSV drops and year-partitioned landing."""
