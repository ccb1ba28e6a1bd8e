"""Writers for stored tables, dashboard exports and run statuses."""
