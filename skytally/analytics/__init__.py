"""Reports over the flights table and the event log. This package does not publish results."""
